-- Order value, fare increases and surge in each comparison period and segment.
-- What digest_pricing returns with its defaults, stated for DuckDB.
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
cells AS (
    SELECT
        *,
        is_test_user = 0 AND (segment = 'all' OR (segment = 'nano') = (package_name ILIKE 'nano%')) AS genuine,
        genuine AND order_status = 'completed' AND updated_ts::DATE BETWEEN opens AND closes AS paid,
        genuine AND shifting_started_ts::DATE BETWEEN opens AND closes AS begun,
        (segment = 'all' OR (segment = 'nano') = (is_nano_order = 1))
            AND created_ts::DATE BETWEEN opens AND closes AS booked
    FROM periods
    CROSS JOIN unnest(['all', 'nn', 'nano']) s(segment)
    LEFT JOIN move_orders ON shifting_type = 'intra_city'
)
SELECT
    period,
    segment,
    avg(coalesce(total_order_fare, 0)) FILTER (paid) AS aov,
    avg(if(fare_delta > 0, 100, 0)) FILTER (begun) AS increased_pct,
    median(fare_delta::DOUBLE) FILTER (begun AND fare_delta > 0) AS median_increase,
    avg(if(booking_surge_multiplier != 1, 100, 0)) FILTER (booked) AS surge_pct,
    avg(if(booking_surge_multiplier > 1, 100, 0)) FILTER (booked) AS surge_up_pct,
    avg(if(booking_surge_multiplier < 1, 100, 0)) FILTER (booked) AS surge_down_pct
FROM cells
GROUP BY 1, 2
