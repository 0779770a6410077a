-- Punctuality and stage lengths of first orders under the original review's thresholds.
-- What arrival_and_durations_by_completion returns with its defaults, stated for DuckDB.
WITH firsts AS (
    SELECT DISTINCT ON (sr_id) *
    FROM move_orders
    SEMI JOIN accounts USING (customer_id)
    WHERE user_flag = 'normal' AND shifting_type = 'intra_city' AND order_status != 'cancelled'
    ORDER BY created_ts, order_id
),
starts AS (
    SELECT DISTINCT ON (order_id) order_id, event_ts, location AS tap
    FROM supervisor_actions
    WHERE action = 'ShiftingStarted'
    ORDER BY event_ts DESC, id DESC
),
pickups AS (
    SELECT order_id, first(l ORDER BY l.id DESC) AS home
    FROM move_orders, unnest(locations) u(l)
    WHERE l.location_type = 0
    GROUP BY 1
),
judged AS (
    SELECT
        *,
        date_diff('minute', shifting_ts, event_ts) AS late,
        shifting_started_ts IS NOT NULL AS begun,
        12742 * asin(
            sqrt(
                sin(radians(tap.lat - home.lat) / 2) ^ 2
                    + cos(radians(tap.lat)) * cos(radians(home.lat)) * sin(radians(tap.lng - home.lng) / 2) ^ 2
            )
        ) AS km
    FROM firsts
    LEFT JOIN starts USING (order_id)
    LEFT JOIN pickups USING (order_id)
    WHERE order_status = 'completed' AND is_nano_order = 0 AND completed_ts IS NOT NULL
)
SELECT
    date_trunc('month', completed_ts)::DATE AS month,
    count(*) AS orders,
    round(avg(if(late <= 30 AND km <= 2, 100, 0)) + 1e-9, 2) AS ota_pct,
    round(avg(if(late > 60, 100, 0)) + 1e-11, 4) AS long_delay_pct,
    quantile_cont(date_diff('minute', vendor_accepted_ts, supervisor_assigned_ts), 0.8) FILTER (begun) AS p80_assign,
    quantile_cont(date_diff('minute', supervisor_assigned_ts, trip_started_ts), 0.8) FILTER (begun) AS p80_prepare,
    quantile_cont(date_diff('minute', trip_started_ts, shifting_started_ts), 0.8) AS p80_travel,
    quantile_cont(date_diff('minute', shifting_started_ts, pickup_completed_ts), 0.8) AS p80_pickup,
    quantile_cont(date_diff('minute', pickup_completed_ts, completed_ts), 0.8) FILTER (begun) AS p80_deliver,
    quantile_cont(date_diff('minute', shifting_started_ts, completed_ts), 0.8) AS p80_trip
FROM judged
GROUP BY 1
