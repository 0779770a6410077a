-- Fulfilment on three bases, for orders promised the same day and the next, optionally per route.
-- What fulfilment_variants returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
versions AS (
    SELECT order_id, s, coalesce(s.route_configuration_id = booked.route_configuration_id, false) AS is_named
    FROM booked
    JOIN routes USING (route_id), unnest(slots) u(s)
    WHERE is_named
        OR (
            s.created_at <= booked.created_at
                AND s.start_time = strftime(pickup_slot_start + INTERVAL 330 MINUTE, '%H:%M')
                AND s.end_time = strftime(pickup_slot_end + INTERVAL 330 MINUTE, '%H:%M')
        )
),
chosen AS (
    SELECT DISTINCT ON (order_id) order_id, s.edd_buffer_in_days AS buffer
    FROM versions
    ORDER BY is_named DESC, s.created_at DESC NULLS LAST, buffer DESC NULLS LAST
)
SELECT
    month,
    CASE buffer WHEN 0 THEN 'same_day' WHEN 1 THEN 'next_day' ELSE 'unknown' END AS delivery_type,
    count(*) AS placed,
    avg(if(state = 3, 100, 0)) AS completed_pct,
    avg(if(state = 4, 100, 0)) AS cancelled_pct,
    avg(if(state BETWEEN 0 AND 2, 100, 0)) AS in_process_pct,
    100 * count(*) FILTER (state = 3) / nullif(
        placed
            - count(*) FILTER (date_diff('second', created_at, list_min([c.created_at FOR c IN cancellations])) <= 60),
        0
    ) AS excl_quick_pct,
    avg(if(state = 3, 100, 0)) FILTER (state IN (3, 4)) AS terminal_pct
FROM booked
LEFT JOIN chosen USING (order_id)
GROUP BY 1, 2
