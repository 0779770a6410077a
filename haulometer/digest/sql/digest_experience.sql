-- Completion and customer ratings in each comparison period and segment, overall and by vendor tier.
-- What digest_experience returns with its defaults, stated for DuckDB.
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
        shifting_ts::DATE BETWEEN opens AND closes AS due,
        order_status = 'completed' AND completed_ts::DATE BETWEEN opens AND closes AS done
    FROM move_orders,
        periods,
        unnest(['all', 'nn', 'nano']) s(segment),
        unnest(['Overall', coalesce(vendor_bucket_type, 'Unknown')]) v(vendor_tier)
    WHERE shifting_type = 'intra_city' AND (segment = 'all' OR (segment = 'nano') = (package_name ILIKE 'nano%'))
)
SELECT
    period,
    segment,
    vendor_tier,
    100 * count(*) FILTER (due AND order_status = 'completed') / nullif(count(vendor_id) FILTER (due), 0)
        AS completion_score_pct,
    avg(CASE classification WHEN 'Promoter' THEN 100 WHEN 'Detractor' THEN -100 ELSE 0 END)
        FILTER (done AND classification IS NOT NULL) AS nps,
    avg(if(classification = 'Detractor', 100, 0)) FILTER (done) AS detractor_pct
FROM cells
WHERE due OR done
GROUP BY 1, 2, 3
