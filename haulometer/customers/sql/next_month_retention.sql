-- Each month's business customers, how many are new, and how many order again the month after.
-- What next_month_retention returns with its defaults, stated for DuckDB.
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
seen AS (
    SELECT customer_id, list(DISTINCT month) AS history
    FROM done
    WHERE customer_type = 'Business'
    GROUP BY 1
)
SELECT
    month,
    count(*) AS customers,
    count(*) FILTER (month = list_min(history)) AS new_customers,
    count(*) FILTER ((month + INTERVAL 1 MONTH)::DATE IN history) AS retained,
    round(100 * retained / customers + 1e-9, 2) AS retention_pct
FROM seen, unnest(history) m(month)
GROUP BY month
