-- How often pickups and drops keep their promised times, by the trip log.
-- What pickup_drop_sla returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
lines AS (
    SELECT DISTINCT ON (cells[1])
        cells[1] AS external_id,
        [
            if(regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'), try_cast(t AS TIMESTAMP), NULL)
                - INTERVAL 330 MINUTE
            FOR t IN [cells[2], cells[3]]
        ] AS reached
    FROM sheet_rows
    WHERE sheet = 'trip_log'
    ORDER BY row_id DESC
),
judged AS (
    SELECT
        month,
        reached[2] IS NOT NULL AS known,
        reached[1] <= pickup_slot_end AS in_slot,
        reached[1] <= pickup_slot_end + INTERVAL 1 HOUR AS in_grace,
        reached[2] <= estimated_delivery_ts AS in_time
    FROM booked
    LEFT JOIN lines USING (external_id)
    WHERE state = 3
)
SELECT
    month,
    count(*) AS completed,
    count(*) FILTER (known) AS logged,
    avg(if(in_slot, 100, 0)) FILTER (known) AS pickup_pct,
    avg(if(in_grace, 100, 0)) FILTER (known) AS pickup_grace_pct,
    avg(if(in_time, 100, 0)) FILTER (known) AS drop_pct,
    avg(if(in_grace AND in_time, 100, 0)) FILTER (known) AS both_pct
FROM judged
GROUP BY month
