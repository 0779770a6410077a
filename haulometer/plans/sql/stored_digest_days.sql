-- The main counts of each day in the digest's seven months, each on its own time basis.
-- What stored_digest_days returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT * FROM move_orders WHERE shifting_type = 'intra_city'
),
starts AS (
    SELECT order_id, event_ts, location AS tap
    FROM supervisor_actions
    WHERE action = 'ShiftingStarted'
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY order_id)
),
pickups AS (
    SELECT order_id, first(l ORDER BY l.id DESC) AS home
    FROM moves, unnest(locations) u(l)
    WHERE l.location_type = 0
    GROUP BY 1
),
punctual AS (
    SELECT DISTINCT order_id, completed_ts
    FROM moves
    JOIN starts USING (order_id)
    JOIN pickups USING (order_id)
    WHERE order_status = 'completed'
        AND date_diff('second', shifting_ts, event_ts) < 1800
        AND 12742 * asin(
            sqrt(
                sin(radians(tap.lat - home.lat) / 2) ^ 2
                    + cos(radians(tap.lat)) * cos(radians(home.lat)) * sin(radians(tap.lng - home.lng) / 2) ^ 2
            )
        ) < 2
),
events (kind, time) AS (
    SELECT 'lead', opp_created_ts
    FROM move_leads
    WHERE user_flag ILIKE 'normal' AND coalesce(shifting_type, 'intra_city') = 'intra_city'
    UNION ALL
    SELECT 'booked', created_ts
    FROM moves
    WHERE user_flag ILIKE 'normal' AND crn LIKE '%MOV%' AND customer_id IN (SELECT customer_id FROM accounts)
    UNION ALL
    SELECT 'scheduled', shifting_ts FROM moves
    UNION ALL
    SELECT 'completed', completed_ts FROM moves WHERE order_status = 'completed'
    UNION ALL
    SELECT 'punctual', completed_ts FROM punctual
    UNION ALL
    SELECT 'rise', shifting_started_ts FROM moves WHERE is_test_user = 0 AND fare_delta > 0
)
SELECT
    time::DATE AS day,
    count(*) FILTER (kind = 'lead') AS leads,
    count(*) FILTER (kind = 'booked') AS booked,
    count(*) FILTER (kind = 'scheduled') AS scheduled,
    count(*) FILTER (kind = 'completed') AS completed,
    count(*) FILTER (kind = 'punctual') AS started_on_time,
    count(*) FILTER (kind = 'rise') AS fare_rises
FROM events
WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-07-30'
GROUP BY 1
