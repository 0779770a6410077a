-- Freight orders left open, by city, with those that look stuck flagged.
-- What stale_open_orders returns with its defaults, stated for DuckDB.
WITH waiting AS (
    SELECT route_id, (created_at + INTERVAL 330 MINUTE)::DATE AS day
    FROM freight_orders
    WHERE state IN (1, 2)
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
)
SELECT
    coalesce(pickup_city, 'Unknown') AS city,
    CASE
        WHEN day > '2026-07-30' THEN 'beyond'
        WHEN day = '2026-07-30' THEN 'expected'
        WHEN day > '2026-07-23' THEN 'recent'
        ELSE 'stale'
    END AS finding,
    count(*) AS orders,
    min(day) AS oldest,
    finding IN ('beyond', 'stale') AS red_flag
FROM waiting
LEFT JOIN routes USING (route_id)
GROUP BY 1, 2
