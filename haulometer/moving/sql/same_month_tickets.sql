-- Tickets per first order, counting only those raised in the month of its allocation.
-- What same_month_tickets returns with its defaults, stated for DuckDB.
WITH firsts AS (
    SELECT DISTINCT ON (sr_id) *
    FROM move_orders
    SEMI JOIN accounts USING (customer_id)
    WHERE user_flag = 'normal' AND shifting_type = 'intra_city' AND order_status != 'cancelled'
    ORDER BY created_ts, order_id
),
allocated AS (
    SELECT order_id, crn, date_trunc('month', a.completed_at)::DATE AS month
    FROM firsts, unnest(attempts) u(a)
    WHERE is_nano_order = 0 AND a.completed_at IS NOT NULL
),
raised AS (
    SELECT
        date_trunc('month', created_at)::DATE AS month,
        crn,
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
    WHERE NOT contains(lower(raised_by), 'detractor')
),
staged AS (
    SELECT *, if(stage IN ('all', own_stage), ticket_number, NULL) AS ticket
    FROM allocated
    LEFT JOIN raised USING (month, crn),
        unnest(['all', 'pre_trip', 'trip_shift', 'pickup', 'completed', 'cancelled']) s(stage)
)
SELECT
    month,
    stage,
    count(DISTINCT order_id) AS orders_base,
    round(count(DISTINCT ticket) / orders_base + 1e-11, 4) AS tpo,
    round(count(DISTINCT ticket) FILTER (raised_by = 'Customer') / orders_base + 1e-11, 4) AS tpo_customer,
    round(count(DISTINCT ticket) FILTER (raised_by IN ('Vendor-Owner', 'Vendor-Supervisor')) / orders_base + 1e-11, 4)
        AS tpo_vendor
FROM staged
GROUP BY 1, 2
