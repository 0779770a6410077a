-- Punctual starts per city, day and time of day, with and without being within 500 m.
-- What on_time_by_slot returns with its defaults, stated for DuckDB.
WITH starts AS (
    SELECT order_id, event_ts, location AS tap
    FROM supervisor_actions
    WHERE action = 'ShiftingStarted'
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY order_id)
),
pickups AS (
    SELECT order_id, first(l ORDER BY l.id DESC) AS home
    FROM move_orders, unnest(locations) u(l)
    WHERE l.location_type = 0
    GROUP BY 1
),
judged AS (
    SELECT
        order_id,
        pickup_city_name,
        shifting_ts,
        event_ts <= shifting_ts + INTERVAL 30 MINUTE AS punctual,
        12742 * asin(
            sqrt(
                sin(radians(tap.lat - home.lat) / 2) ^ 2
                    + cos(radians(tap.lat)) * cos(radians(home.lat)) * sin(radians(tap.lng - home.lng) / 2) ^ 2
            )
        ) AS km
    FROM move_orders
    LEFT JOIN starts USING (order_id)
    LEFT JOIN pickups USING (order_id)
    WHERE order_status = 'completed'
        AND shifting_type = 'intra_city'
        AND shifting_ts IS NOT NULL
        AND pickup_city_name IS NOT NULL
)
SELECT
    pickup_city_name AS city,
    shifting_ts::DATE AS day,
    CASE
        WHEN hour(shifting_ts) BETWEEN 4 AND 10 THEN 'morning'
        WHEN hour(shifting_ts) BETWEEN 11 AND 15 THEN 'afternoon'
        ELSE 'evening'
    END AS slot,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (punctual) AS on_time,
    count(DISTINCT order_id) FILTER (punctual AND km <= 0.5) AS on_time_near,
    100 * on_time / orders AS on_time_pct,
    100 * on_time_near / orders AS on_time_near_pct
FROM judged
GROUP BY 1, 2, 3
