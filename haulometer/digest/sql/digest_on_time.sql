-- Punctual and very late starts in each comparison period and segment.
-- What digest_on_time returns with its defaults, stated for DuckDB.
WITH periods(period, opens, closes) AS (
    VALUES
        ('mtd_this', DATE '2026-07-01', DATE '2026-07-30'),
        ('mtd_last', '2026-06-01', '2026-06-30'),
        ('wtd_this', '2026-07-27', '2026-07-30'),
        ('wtd_last', '2026-07-20', '2026-07-23'),
        ('lastwk', '2026-07-20', '2026-07-26')
    UNION ALL
    SELECT kind || back, make_date(2026, 7 - back, 1) AS day_one, least(last_day(day_one), day_one + more_days)
    FROM range(1, 7) b(back), (VALUES ('m', 29), ('f', 30)) k(kind, more_days)
),
starts AS (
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
        package_name,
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
    WHERE order_status = 'completed' AND shifting_type = 'intra_city'
)
SELECT
    period,
    segment,
    count(DISTINCT order_id) AS orders,
    100 * count(DISTINCT order_id) FILTER (late < 1800 AND km < 2) / orders AS ota_pct,
    100 * count(DISTINCT order_id) FILTER (late >= 3600) / orders AS long_delay_pct
FROM judged
JOIN periods ON completed_ts::DATE BETWEEN opens AND closes, unnest(['all', 'nn', 'nano']) s(segment)
WHERE segment = 'all' OR (segment = 'nano') = (package_name ILIKE 'nano%')
GROUP BY 1, 2
