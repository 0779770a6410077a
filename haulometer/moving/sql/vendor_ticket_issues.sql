-- How often vendors need support, and for which of five followed issues.
-- What vendor_ticket_issues returns with its defaults, stated for DuckDB.
WITH eligible AS (
    SELECT crn, attempts
    FROM move_orders
    WHERE shifting_type = 'intra_city' AND contains(crn, 'MOV') AND package_name NOT ILIKE '%nano%'
),
base AS (
    SELECT date_trunc('month', a.completed_at + INTERVAL 330 MINUTE)::DATE AS month, count(DISTINCT crn) AS moves
    FROM eligible, unnest(attempts) u(a)
    WHERE a.is_active
    GROUP BY 1
),
counted AS (
    SELECT date_trunc('month', created_at + INTERVAL 330 MINUTE)::DATE AS month, ticket_number, issue, raised_by
    FROM support_tickets
    SEMI JOIN eligible USING (crn)
    WHERE issue IS NOT NULL AND raised_by IS DISTINCT FROM 'Detractor'
),
per_issue AS (
    SELECT month, issue, count(DISTINCT ticket_number) AS tickets
    FROM counted
    WHERE raised_by IN ('Vendor-Owner', 'Vendor-Supervisor')
    GROUP BY 1, 2
),
shares AS (
    SELECT
        *,
        round(100 * tickets / (SELECT count(DISTINCT ticket_number) FROM counted c WHERE c.month = p.month) + 1e-9, 2)
            AS pct
    FROM per_issue p
)
SELECT
    month,
    round(sum(tickets) / moves + 1e-11, 4) AS vendor_tpo,
    max(pct) FILTER (issue = 'Changes in order requirement') AS requirement_pct,
    max(pct) FILTER (issue = 'Supervisor Reject order') AS reject_pct,
    max(pct) FILTER (issue = 'Cancellation') AS cancellation_pct,
    max(pct) FILTER (issue = 'Customer Unreachable') AS unreachable_pct,
    max(pct) FILTER (issue = 'Payment related') AS payment_pct
FROM shares
JOIN base USING (month)
GROUP BY month, moves
