-- How many orders a shared trip carries. Every customer counts, since all take room on the truck.
-- What clubbed_orders_per_trip returns with its defaults, stated for DuckDB.
WITH shared AS (
    SELECT date_trunc('month', o.created_at + INTERVAL 330 MINUTE)::DATE AS month, count(DISTINCT order_id) AS n
    FROM freight_orders o
    JOIN batch_links USING (order_id)
    WHERE state = 3
    GROUP BY month, batch_id
    HAVING n > 1
)
SELECT
    month,
    count(*) AS trips,
    sum(n)::BIGINT AS orders,
    round(avg(n) + 1e-9, 2) AS orders_per_trip
FROM shared
GROUP BY month
