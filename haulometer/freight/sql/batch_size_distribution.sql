-- How many trips carry one order, two orders, and so on.
-- What batch_size_distribution returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
links AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status, created_at AS linked_at, batch_status, jobs
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
),
batches AS (
    SELECT count(*) AS batch_size
    FROM booked
    JOIN links USING (order_id)
    WHERE state != 4
    GROUP BY batch_id
)
SELECT batch_size, count(*) AS trips, 100 * trips / (SELECT count(*) FROM batches) AS trip_share_pct
FROM batches
GROUP BY 1
