-- Thirteen weeks of orders and fulfilment for the twelve busiest routes.
-- What route_weekly_trend returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
labelled AS (
    SELECT route_label AS route, date_trunc('week', day)::DATE AS week, day, state
    FROM booked
    JOIN routes USING (route_id)
    WHERE day <= '2026-07-30'
),
busiest AS (
    SELECT route
    FROM labelled
    WHERE state = 3 AND day >= '2026-07-24'
    GROUP BY route
    ORDER BY count(*) DESC, route
    LIMIT 12
),
weeks AS (
    SELECT route, DATE '2026-05-04' + 7 * n::INT AS week
    FROM busiest, range(13) r(n)
)
SELECT
    route,
    week,
    count(state) AS placed,
    count(*) FILTER (state = 3) AS completed,
    round(100 * completed / greatest(placed, 1) + 1e-9, 2) AS fulfilment_pct
FROM weeks
LEFT JOIN labelled USING (route, week)
GROUP BY 1, 2
