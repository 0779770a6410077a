-- Routes in tiers by volume, to see whether the busy ones are served better.
-- What route_volume_tiers returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
volumes AS (
    SELECT
        month,
        trim(route_name, ' ') AS route,
        count(*) AS placed,
        avg(if(state = 3, 100, 0)) AS fulfilment_pct
    FROM booked
    JOIN routes USING (route_id)
    WHERE route_name IS NOT NULL
    GROUP BY 1, 2
),
standings AS (
    SELECT v.*, count(*) FILTER (o.placed > v.placed) / greatest(count(*) - 1, 1) AS standing
    FROM volumes v
    JOIN volumes o ON o.month = v.month
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN standing > 0.5 THEN 'BOTTOM_50'
        WHEN standing > 0.25 THEN 'TOP_50'
        WHEN standing > 0.1 THEN 'TOP_25'
        ELSE 'TOP_10'
    END AS tier
FROM standings
