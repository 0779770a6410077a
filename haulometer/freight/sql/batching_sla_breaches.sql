-- How much more often pickups and drops are late on shared trips than on solo ones.
-- What batching_sla_breaches returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
links AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status, batch_status
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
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
        count(*) OVER (PARTITION BY batch_id) > 1 AS is_shared,
        (reached[1] > pickup_slot_end + INTERVAL 1 HOUR)::INT AS late_pickup,
        (reached[2] > estimated_delivery_ts)::INT AS late_drop
    FROM booked
    JOIN links USING (order_id)
    LEFT JOIN lines USING (external_id)
    WHERE state = 3 AND status = 3
),
legs AS (
    SELECT
        month,
        is_shared,
        unnest(['pickup', 'drop', 'either']) AS leg,
        unnest([late_pickup, late_drop, late_pickup | late_drop]) AS late
    FROM judged
)
SELECT
    month,
    leg,
    count(*) FILTER (is_shared) AS shared_orders,
    count(*) FILTER (NOT is_shared) AS solo_orders,
    avg(100 * late) FILTER (is_shared) AS shared_breach_pct,
    avg(100 * late) FILTER (NOT is_shared) AS solo_breach_pct,
    shared_breach_pct - solo_breach_pct AS excess_points
FROM legs
WHERE late IS NOT NULL
GROUP BY 1, 2
