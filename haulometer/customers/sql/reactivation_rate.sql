-- How many long-idle customers come back each month.
-- What reactivation_rate returns with its defaults, stated for DuckDB.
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
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS opening
    FROM done
),
standing AS (
    SELECT opening, opening - max(day) FILTER (day < opening) >= 60 AS is_idle, bool_or(month = opening) AS came_back
    FROM months, done
    GROUP BY opening, customer_id
)
SELECT
    opening AS month,
    count(*) FILTER (is_idle) AS idle,
    count(*) FILTER (is_idle AND came_back) AS reactivated,
    round(reactivated / nullif(idle, 0) + 1e-11, 4) AS reactivation_rate
FROM standing
GROUP BY 1
