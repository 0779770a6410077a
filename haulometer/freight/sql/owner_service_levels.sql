-- How punctual each truck owner is, and how often they are liable for damage.
-- What owner_service_levels returns with its defaults, stated for DuckDB.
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
trucks AS (
    SELECT partner_id, v.registration_number AS plate
    FROM partners, unnest(vehicles) u(v)
    WHERE business_line = 'freight'
),
carriers AS (
    SELECT DISTINCT order_id, partner_id
    FROM booked, unnest(assignments) u(a)
    JOIN trucks ON plate = a.registration_number
    WHERE state = 3 AND a.is_active
),
judged AS (
    SELECT
        month,
        partner_id,
        reached[2] IS NOT NULL AS known,
        reached[1] <= pickup_slot_end + INTERVAL 1 HOUR AS in_grace,
        reached[2] <= estimated_delivery_ts AS in_time,
        external_id IN (
            SELECT external_id
            FROM freight_claims
            WHERE claim_type ILIKE 'damage' AND assessment.liable_party ILIKE 'partner'
        ) AS is_liable
    FROM booked
    JOIN carriers USING (order_id)
    LEFT JOIN lines USING (external_id)
)
SELECT
    month,
    partner_id,
    count(*) AS completed,
    count(*) FILTER (known) AS logged,
    avg(if(in_grace, 100, 0)) FILTER (known) AS pickup_grace_pct,
    avg(if(in_time, 100, 0)) FILTER (known) AS drop_pct,
    avg(if(in_grace AND in_time, 100, 0)) FILTER (known) AS both_pct,
    avg(if(is_liable, 100, 0)) AS partner_damage_pct
FROM judged
GROUP BY month, partner_id
