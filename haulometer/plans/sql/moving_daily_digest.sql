-- Publish the daily digest, and return orders, order value and ratings from its headline scorecard.
-- What moving_daily_digest returns with its defaults, stated for DuckDB.
WITH periods(period, opens, closes) AS (
    VALUES
        ('mtd_this', DATE '2026-07-01', DATE '2026-07-30'),
        ('mtd_last', '2026-06-01', '2026-06-30'),
        ('wtd_this', '2026-07-27', '2026-07-30'),
        ('wtd_last', '2026-07-20', '2026-07-23'),
        ('last_week', '2026-07-20', '2026-07-26')
    UNION ALL
    SELECT 'f' || back, make_date(2026, 7 - back, 1) AS day_one, last_day(day_one)
    FROM range(1, 7) b(back)
),
moves AS (
    SELECT *, package_name ILIKE 'nano%' AS nano, order_status = 'completed' AS done
    FROM move_orders
    WHERE shifting_type = 'intra_city'
),
amounts(of_metric, dated, is_nano, amount) AS (
    SELECT 'orders', created_ts, coalesce(nano, false), 1
    FROM moves
    SEMI JOIN accounts USING (customer_id)
    WHERE lower(user_flag) = 'normal' AND contains(crn, 'MOV')
    UNION ALL
    SELECT 'aov', updated_ts, nano, coalesce(total_order_fare, 0)
    FROM moves
    WHERE done AND is_test_user = 0
    UNION ALL
    SELECT 'detractor_pct', completed_ts, nano, if(classification = 'Detractor', 100, 0)
    FROM moves
    WHERE done
    UNION ALL
    SELECT 'nps', completed_ts, nano, CASE classification WHEN 'Promoter' THEN 100 WHEN 'Detractor' THEN -100 ELSE 0 END
    FROM moves
    WHERE done AND classification IS NOT NULL
),
measured AS (
    SELECT segment, metric, period, if(metric = 'orders', count(amount), avg(amount)) AS v
    FROM periods
    CROSS JOIN unnest(['all', 'nn', 'nano']) s(segment)
    CROSS JOIN unnest(['orders', 'aov', 'nps', 'detractor_pct']) m(metric)
    LEFT JOIN amounts ON of_metric = metric
        AND dated::DATE BETWEEN opens AND closes
        AND (segment = 'all' OR (segment = 'nano') = is_nano)
    GROUP BY 1, 2, 3
)
SELECT
    segment,
    metric,
    max(v) FILTER (period = 'mtd_this') AS mtd_this,
    max(v) FILTER (period = 'mtd_last') AS mtd_last,
    max(v) FILTER (period = 'wtd_this') AS wtd_this,
    max(v) FILTER (period = 'wtd_last') AS wtd_last,
    max(v) FILTER (period = 'last_week') AS last_week,
    avg(v) FILTER (period GLOB 'f[1-3]') AS full3,
    avg(v) FILTER (period GLOB 'f[1-6]') AS full6,
    CASE round(mtd_this - mtd_last, 9) * if(metric = 'detractor_pct', -1, 1) >= 0
        WHEN true THEN 'green'
        WHEN false THEN 'amber'
        ELSE 'none'
    END AS band
FROM measured
GROUP BY 1, 2
