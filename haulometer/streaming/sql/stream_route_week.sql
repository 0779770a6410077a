-- Bring each route's sliding seven-day orders and fulfilment up to date, and return them.
-- What stream_route_week returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
)
SELECT
    route_label AS route,
    day + ahead::INT AS end_day,
    count(*) AS placed,
    count(*) FILTER (state = 3) AS completed,
    count(*) FILTER (state != 3 AND date_diff('second', created_at, updated_at) <= 60) AS quick,
    100 * completed / placed AS fulfilment_pct
FROM booked
JOIN routes USING (route_id), range(7) r(ahead)
GROUP BY 1, 2
