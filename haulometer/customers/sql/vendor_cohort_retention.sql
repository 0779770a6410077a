-- How much of each month's new truck vendors is still carrying orders in the following twelve months.
-- What vendor_cohort_retention returns with its defaults, stated for DuckDB.
WITH done AS (
    SELECT
        *,
        (created_at + INTERVAL 330 MINUTE)::DATE AS day,
        date_trunc('month', day)::DATE AS month,
        if(frequency IN (1, 2, 3, 4), 'Business', 'Personal') AS customer_type
    FROM freight_orders
    LEFT JOIN accounts USING (customer_id)
    WHERE state = 3 AND customer_id IS NOT NULL AND is_internal IS NOT TRUE
),
fleets AS (
    SELECT nullif(regexp_replace(lower(cells[1]), '[ -]', '', 'g'), '') AS plate, cells[2] AS vendor
    FROM sheet_rows
    WHERE sheet = 'vendor_plates' AND vendor IS NOT NULL
),
worked AS (
    SELECT DISTINCT vendor, month
    FROM done, unnest(assignments) u(a)
    JOIN fleets ON plate = regexp_replace(lower(a.registration_number), '[ -]', '', 'g')
    WHERE a.is_active AND order_id IN (SELECT order_id FROM batch_links)
),
cohorts AS (
    SELECT vendor, min(month) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM worked
    GROUP BY 1
)
SELECT
    cohort,
    date_diff('month', cohort, month)::INT AS month_offset,
    cohort_size,
    count(*) AS active,
    100 * active / cohort_size AS retention_pct
FROM worked
JOIN cohorts USING (vendor)
WHERE month_offset <= 12
GROUP BY 1, 2, 3
