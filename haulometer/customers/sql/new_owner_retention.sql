-- How many of each month's new truck owners start work, and how many are working the month after.
-- What new_owner_retention returns with its defaults, stated for DuckDB.
WITH hauls AS (
    SELECT a.registration_number AS plate, (o.created_at + INTERVAL 330 MINUTE)::DATE AS day
    FROM freight_orders o, unnest(assignments) u(a)
    WHERE state = 3 AND a.is_active
),
worked AS (
    SELECT DISTINCT partner_id, date_diff('month', onboarded_on, day) AS months_in
    FROM partners, unnest(vehicles) u(v)
    JOIN hauls ON plate = v.registration_number
)
SELECT
    date_trunc('month', onboarded_on)::DATE AS month,
    count(DISTINCT partner_id) AS onboarded,
    count(*) FILTER (months_in = 0) AS started,
    count(*) FILTER (months_in = 1) AS retained,
    100 * retained / onboarded AS retention_pct
FROM partners
LEFT JOIN worked USING (partner_id)
WHERE business_line = 'freight' AND onboarded_on IS NOT NULL
GROUP BY month
