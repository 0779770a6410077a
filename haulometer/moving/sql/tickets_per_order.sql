-- The support load per completed move, by the order's stage and by who raised the ticket.
-- What tickets_per_order returns with its defaults, stated for DuckDB.
WITH base AS (
    SELECT date_trunc('month', a.completed_at + INTERVAL 330 MINUTE)::DATE AS month, count(DISTINCT crn) AS orders_base
    FROM move_orders, unnest(attempts) u(a)
    WHERE shifting_type = 'intra_city'
        AND contains(crn, 'MOV')
        AND package_name NOT ILIKE '%nano%'
        AND a.is_active
        AND a.completed_at IS NOT NULL
    GROUP BY 1
),
counted AS (
    SELECT
        date_trunc('month', created_at + INTERVAL 330 MINUTE)::DATE AS month,
        ticket_number,
        raised_by,
        order_status_when_ticket_created AS status,
        CASE
            WHEN status IN ('open', 'vendor_accepted', 'supervisor_assigned', 'supervisor_accepted') THEN 'pre_trip'
            WHEN status IN ('trip_started', 'shifting_started') THEN 'trip_shift'
            WHEN status = 'pickup_completed' THEN 'pickup'
            WHEN status IN ('completed', 'cancelled') THEN status
        END AS own_stage
    FROM support_tickets
    WHERE contains(crn, 'MOV')
        AND hs_package NOT ILIKE '%nano%'
        AND raised_by IS DISTINCT FROM 'Detractor'
        AND coalesce(
            shifting_type = 'intra_city', crn IN (SELECT crn FROM move_orders WHERE shifting_type = 'intra_city')
        )
),
staged AS (
    SELECT *, if(stage IN ('all', own_stage), ticket_number, NULL) AS ticket
    FROM base
    LEFT JOIN counted USING (month),
        unnest(['all', 'pre_trip', 'trip_shift', 'pickup', 'completed', 'cancelled']) s(stage)
),
counts AS (
    SELECT
        month,
        stage,
        orders_base,
        if(count(ticket_number) > 0, orders_base, NULL) AS divisor,
        count(DISTINCT ticket) AS anyone,
        count(DISTINCT ticket) FILTER (raised_by = 'Customer') AS customers,
        count(DISTINCT ticket) FILTER (raised_by ILIKE 'vendor%') AS vendors
    FROM staged
    GROUP BY 1, 2, 3
)
SELECT
    month,
    stage,
    orders_base,
    round(anyone / divisor + 1e-11, 4) AS tpo,
    round(customers / divisor + 1e-11, 4) AS tpo_customer,
    round(vendors / divisor + 1e-11, 4) AS tpo_vendor
FROM counts
