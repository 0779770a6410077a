-- Publish the weekly freight report, and return fulfilment and cancellations per city and for the network.
-- What freight_weekly_report returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
judged AS (
    SELECT
        day - dayofweek(day)::INT AS week,
        if(is_active = 'True', pickup_city, NULL) AS own_city,
        state,
        estimated_fare,
        coalesce(
            state = 4 AND date_diff('second', created_at, list_min([c.created_at FOR c IN cancellations])) <= 60, false
        ) AS quick,
        coalesce(len([a FOR a IN assignments IF a.is_active AND a.vehicle_name IS NOT NULL]) > 0, false) AS had_driver
    FROM booked
    LEFT JOIN routes USING (route_id)
    WHERE day <= '2026-07-25'
)
SELECT
    week,
    city,
    count(*) FILTER (state IN (3, 4)) AS closed,
    count(*) FILTER (state = 3) AS completed,
    count(*) FILTER (state IN (1, 2)) AS open_orders,
    100 * completed / nullif(closed - count(*) FILTER (quick), 0) AS fulfilment_pct,
    100 * count(*) FILTER (state = 4 AND NOT quick) / nullif(closed, 0) AS cancel_pct,
    100 * count(*) FILTER (state = 4 AND NOT quick AND had_driver) / nullif(closed, 0) AS cadf_pct,
    cancel_pct - cadf_pct AS cbdf_pct,
    avg(coalesce(estimated_fare, 0)) FILTER (state = 3) / 100 AS aov
FROM judged, unnest(['Network', own_city]) c(city)
WHERE city IS NOT NULL
GROUP BY 1, 2
