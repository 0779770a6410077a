-- Escalations and damage claims per completed move in each comparison period and segment.
-- What digest_escalations returns with its defaults, stated for DuckDB.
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
moves AS (
    SELECT crn, segment, order_status = 'completed' AS done, completed_ts
    FROM move_orders, unnest(['all', if(package_name ILIKE '%nano%', 'nano', 'nn')]) s(segment)
    WHERE shifting_type = 'intra_city' AND package_name IS NOT NULL
),
lines AS (
    SELECT
        'MOV' || regexp_replace(cells[1], '\D', '', 'g') AS crn,
        trim(cells[2], ' ') AS reason,
        regexp_full_match(cells[3], '\d\d?/\d\d?/\d{4}') AS slashed,
        coalesce(
            if(sheet = 'social_escalations' AND slashed, try_strptime(cells[3], '%d/%m/%Y'), NULL),
            if(
                regexp_full_match(cells[3], '\d\d?-[A-Za-z]{3}-\d\d'),
                try_strptime(cells[3][:-3] || '20' || cells[3][-2:], '%d-%b-%Y'),
                NULL
            ),
            if(slashed, try_strptime(cells[3], '%m/%d/%Y'), NULL)
        )::DATE AS received_on
    FROM sheet_rows
    WHERE sheet IN ('social_escalations', 'office_escalations')
        AND regexp_matches(cells[1], 'ov|mv', 'i')
        AND reason IS NOT NULL
),
items AS (
    SELECT
        'move' AS kind,
        segment,
        crn AS item,
        completed_ts::DATE AS day
    FROM moves
    WHERE done
    UNION
    SELECT 'escalation', segment, crn || ':' || reason, received_on
    FROM lines
    JOIN moves USING (crn)
    UNION
    SELECT 'damage', segment, ticket_number, (created_at + INTERVAL 330 MINUTE)::DATE
    FROM support_tickets
    JOIN moves USING (crn)
    WHERE done AND contains(crn, 'MOV') AND action_taken = 'Damage form sent' AND raised_by = 'Customer'
)
SELECT
    period,
    segment,
    count(DISTINCT item) FILTER (kind = 'move') AS completed,
    count(DISTINCT item) FILTER (kind = 'escalation') AS escalations,
    count(DISTINCT item) FILTER (kind = 'damage') AS damages,
    100 * escalations / completed AS escalation_pct,
    100 * damages / completed AS damage_pct
FROM items
JOIN periods ON day BETWEEN opens AND closes
GROUP BY 1, 2
HAVING completed > 0
