-- How many of the batches that each truck owner took on they carried to completion.
-- What owner_batch_completion returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
links AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status, batch_status
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
),
trucks AS (
    SELECT partner_id, v.registration_number AS plate
    FROM partners, unnest(vehicles) u(v)
    WHERE business_line = 'freight'
),
batched AS (
    SELECT
        batch_id,
        assignments,
        min(month) OVER (PARTITION BY batch_id) AS month,
        state = 3 AND status = 3 AND batch_status = 2 AS is_done
    FROM booked
    JOIN links USING (order_id)
)
SELECT
    month,
    partner_id,
    count(DISTINCT batch_id) AS accepted,
    count(DISTINCT batch_id) FILTER (is_done AND a.is_active) AS completed,
    100 * completed / accepted AS completion_pct
FROM batched, unnest(assignments) u(a)
JOIN trucks ON plate = a.registration_number
GROUP BY 1, 2
