-- Orders, allocation and deallocation with their periods side by side, baselines and bands.
-- What comparison_scorecard returns with its defaults, stated for DuckDB.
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
measured AS (
    SELECT
        period,
        segment,
        metric,
        CASE
            WHEN count(order_id) = 0 THEN NULL
            WHEN metric = 'orders' THEN count(*)
            WHEN metric = 'allocation_pct' THEN avg(if(is_allocated = 1, 100, 0))
            ELSE avg(if(is_deallocated_post_accept = 1, 100, 0))
        END AS v
    FROM periods
    CROSS JOIN unnest(['all', 'nn', 'nano']) s(segment)
    CROSS JOIN unnest(['orders', 'allocation_pct', 'deallocation_pct']) m(metric)
    LEFT JOIN move_orders ON shifting_type = 'intra_city'
        AND is_test_user = 0
        AND shifting_ts::DATE BETWEEN opens AND closes
        AND (segment = 'all' OR (segment = 'nano') = (is_nano_order = 1))
    GROUP BY 1, 2, 3
),
card AS (
    SELECT
        segment,
        metric,
        max(v) FILTER (period = 'mtd_this') AS mtd_this,
        max(v) FILTER (period = 'mtd_last') AS mtd_last,
        max(v) FILTER (period = 'wtd_this') AS wtd_this,
        max(v) FILTER (period = 'wtd_last') AS wtd_last,
        max(v) FILTER (period = 'lastwk') AS last_week,
        avg(v) FILTER (period GLOB 'm[1-3]') AS same3,
        avg(v) FILTER (period GLOB 'm[1-6]') AS same6,
        avg(v) FILTER (period GLOB 'f[1-3]') AS full3,
        avg(v) FILTER (period GLOB 'f[1-6]') AS full6,
        (count(v) FILTER (period GLOB 'm[1-6]'))::INT AS months_present,
        if(metric = 'orders', mtd_this / nullif(mtd_last, 0), wtd_this / nullif(same6, 0)) - 1 AS change,
        round(if(metric = 'deallocation_pct', -change, change), 9) AS gain
    FROM measured
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (gain),
    CASE
        WHEN gain IS NULL THEN 'none'
        WHEN gain >= 0.2 THEN 'much_better'
        WHEN gain >= 0 THEN 'better'
        WHEN gain > -0.2 THEN 'worse'
        ELSE 'much_worse'
    END AS band
FROM card
