-- How many orders keep every promise: pickup, delivery, weight and no damage.
-- What perfect_orders returns with its defaults, stated for DuckDB.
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
        list_count(reached) = 2 AS known,
        known AND coalesce(reached[1] > pickup_slot_end, true) AS late_pickup,
        known
            AND coalesce(reached[2] > (pickup_slot_start + INTERVAL 330 MINUTE)::DATE + 1 + TIME '06:30:00', true)
                AS late_drop,
        list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'CUSTOMER_DECLARED']) AS said,
        list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'OPS_DECLARED' AND l.is_active]) AS found,
        known AND coalesce(said != found, false) AS other_weight,
        known AND external_id IN (SELECT external_id FROM freight_claims WHERE claim_type ILIKE 'damage') AS claimed
    FROM booked
    LEFT JOIN lines USING (external_id)
    WHERE state = 3
)
SELECT
    month,
    count(*) AS completed,
    count(*) FILTER (known) AS logged,
    count(*) FILTER (late_pickup) AS late_pickups,
    count(*) FILTER (late_drop) AS late_drops,
    count(*) FILTER (other_weight) AS reweighed,
    count(*) FILTER (claimed) AS damaged,
    logged - count(*) FILTER (late_pickup OR late_drop OR other_weight OR claimed) AS perfect,
    100 * perfect / nullif(logged, 0) AS perfect_pct
FROM judged
GROUP BY month
