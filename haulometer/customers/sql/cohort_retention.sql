-- How much of each month's new customers is active in each of the following twelve months.
-- What cohort_retention returns with its defaults, stated for DuckDB.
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
cohorts AS (
    SELECT customer_id, min(month) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM done
    GROUP BY 1
)
SELECT
    cohort,
    date_diff('month', cohort, month)::INT AS month_offset,
    cohort_size,
    count(DISTINCT customer_id) AS active,
    100 * active / cohort_size AS retention_pct
FROM done
JOIN cohorts USING (customer_id)
WHERE month_offset <= 12
GROUP BY 1, 2, 3
