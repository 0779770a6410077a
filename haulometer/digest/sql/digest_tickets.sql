-- Tickets per move in each comparison period and segment; a ticket counts where its order does.
-- What digest_tickets returns with its defaults, stated for DuckDB.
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
raised AS (
    SELECT crn, ticket_number, (created_at + INTERVAL 330 MINUTE)::DATE AS raised_on
    FROM support_tickets
    WHERE raised_by IS DISTINCT FROM 'Detractor' AND raised_on BETWEEN '2026-01-01' AND '2026-07-30'
),
moves AS (
    SELECT DISTINCT period, segment, crn
    FROM move_orders
    JOIN periods ON completed_ts::DATE BETWEEN opens AND closes,
        unnest(['all', if(package_name ILIKE '%nano%', 'nano', 'nn')]) s(segment)
    WHERE shifting_type = 'intra_city' AND crn IS NOT NULL
)
SELECT
    period,
    segment,
    count(DISTINCT crn) AS orders,
    count(DISTINCT ticket_number) AS tickets,
    tickets / orders AS tpo,
    if(period LIKE 'mtd%', count(DISTINCT ticket_number) FILTER (raised_on >= '2026-06-01') / orders, NULL)
        AS headline_tpo
FROM moves
LEFT JOIN raised USING (crn)
GROUP BY 1, 2
