-- How many crews start punctually and at the pickup address.
-- What on_time_arrival returns with its defaults, stated for DuckDB.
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
        completed_ts,
        event_ts,
        date_diff('second', shifting_ts, event_ts) AS late,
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
        AND package_name NOT ILIKE 'nano%'
        AND completed_ts IS NOT NULL
)
SELECT
    date_trunc('month', completed_ts)::DATE AS month,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (late < 1800 AND km < 2) AS on_time,
    count(DISTINCT order_id) FILTER (event_ts IS NOT NULL AND NOT coalesce(late < 1800 AND km < 2, false)) AS delayed,
    count(*) FILTER (event_ts IS NULL) AS unset,
    count(DISTINCT order_id) FILTER (late >= 3600) AS long_delay,
    round(100 * on_time / orders + 1e-9, 2) AS ota_pct,
    round(long_delay / orders + 1e-11, 3) AS long_delay_share
FROM judged
GROUP BY 1
