-- Where in an order's life cancellations fall: around finding a driver, and around the pickup slot.
-- What cancellation_stage returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
timed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY month) AS placed,
        list_min([c.created_at FOR c IN cancellations]) AS ended,
        len([a FOR a IN assignments IF a.is_active AND a.vehicle_name IS NOT NULL]) > 0 AS had_driver
    FROM booked
),
judged AS (
    SELECT
        *,
        CASE
            WHEN ended IS NULL OR pickup_slot_start IS NULL OR pickup_slot_end IS NULL THEN 'unknown'
            WHEN ended < pickup_slot_start THEN 'before_slot'
            WHEN ended > pickup_slot_end THEN 'after_slot'
            ELSE 'in_slot'
        END AS timing
    FROM timed
    WHERE state = 4 AND (ended IS NULL OR date_diff('second', created_at, ended) > 60)
)
SELECT
    month,
    if(had_driver, 'after_driver', 'before_driver') AS stage,
    timing,
    least(
        3,
        CASE timing
            WHEN 'before_slot' THEN date_sub('hour', ended, pickup_slot_start)
            WHEN 'after_slot' THEN date_sub('hour', pickup_slot_end, ended)
            ELSE 0
        END
    )::INT AS hours_off,
    count(*) AS cancelled,
    100 * cancelled / max(placed) AS share_pct
FROM judged
GROUP BY 1, 2, 3, 4
