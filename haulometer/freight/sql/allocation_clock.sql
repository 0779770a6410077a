-- How long orders wait for their first and their final vehicle.
-- What allocation_clock returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
picked AS (
    SELECT
        order_id,
        month,
        booked.created_at AS made,
        (pickup_slot_start + INTERVAL 330 MINUTE)::DATE + TIME '02:30:00' AS anchor,
        day = anchor::DATE AS same_day,
        first(a ORDER BY a.created_at, a.registration_number NULLS LAST) AS earliest,
        first(a ORDER BY a.created_at DESC, a.registration_number NULLS LAST) FILTER (a.is_active) AS latest
    FROM booked, unnest(assignments) u(a)
    WHERE state = 3 AND a.created_at IS NOT NULL
    GROUP BY 1, 2, 3, 4, day
),
clocks AS (
    SELECT
        month,
        clock,
        if(
            clock != 'final' OR latest.registration_number = earliest.registration_number,
            earliest.created_at,
            latest.created_at
        ) AS got,
        CASE
            WHEN clock = 'raw' THEN epoch_us(got) - epoch_us(made)
            WHEN got <= anchor THEN 0
            ELSE epoch_us(got) - epoch_us(if(same_day, made, anchor))
        END / 6e7 AS wait
    FROM picked, unnest(['raw', 'first', 'final']) c(clock)
)
SELECT
    month,
    clock,
    count(*) AS orders,
    median(wait) AS p50_minutes,
    quantile_cont(wait, 0.8) AS p80_minutes
FROM clocks
WHERE wait IS NOT NULL
GROUP BY 1, 2
