-- Leads, orders, conversion and channel mix in each comparison period and segment.
-- What digest_funnel returns with its defaults, stated for DuckDB.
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
tagged AS (
    SELECT
        *,
        CASE
            WHEN source_details = 'Desktop Website' THEN 'desktop'
            WHEN source_details = 'Mobile Website' THEN 'mobile'
            WHEN source BETWEEN 1 AND 3 THEN 'app'
            WHEN source = 4 THEN 'others'
            ELSE 'mobile'
        END AS own_channel
    FROM move_leads
),
steps AS (
    SELECT opp_created_ts::DATE AS day, own_channel, NULL::VARCHAR AS own_segment
    FROM tagged
    WHERE lower(user_flag) = 'normal' AND coalesce(shifting_type, 'intra_city') = 'intra_city'
    UNION ALL
    SELECT
        created_ts::DATE,
        coalesce(
            (SELECT arg_max(own_channel, (opp_created_ts, opp_id)) FROM tagged t WHERE t.sr_id = o.sr_id), 'mobile'
        ),
        if(package_name ILIKE 'nano%', 'nano', 'nn')
    FROM move_orders o
    SEMI JOIN accounts USING (customer_id)
    WHERE lower(user_flag) = 'normal' AND shifting_type = 'intra_city' AND contains(crn, 'MOV')
),
cells AS (
    SELECT *, channel IN ('all', own_channel) AS in_channel, segment IN ('all', own_segment) AS in_segment
    FROM steps
    JOIN periods ON day BETWEEN opens AND closes,
        unnest(['all', 'nn', 'nano']) s(segment),
        unnest(['all', 'app', 'desktop', 'mobile', 'others']) c(channel)
)
SELECT
    period,
    segment,
    channel,
    count(*) FILTER (in_channel AND own_segment IS NULL) AS leads,
    count(own_segment) FILTER (in_channel AND in_segment) AS orders,
    100 * count(own_segment) FILTER (in_channel) / nullif(leads, 0) AS conversion_pct,
    100 * orders / nullif(count(own_segment) FILTER (in_segment), 0) AS order_share_pct
FROM cells
GROUP BY 1, 2, 3
HAVING count(own_segment) BETWEEN 1 AND count(*) - 1
