-- Whether truck owners are added as fast as they are lost, and how many of them really work.
-- What owner_supply returns with its defaults, stated for DuckDB.
WITH hauls AS (
    SELECT a.registration_number AS plate, date_trunc('month', o.created_at + INTERVAL 330 MINUTE)::DATE AS month
    FROM freight_orders o, unnest(assignments) u(a)
    WHERE state = 3 AND a.is_active
),
owners AS (
    SELECT *, date_trunc('month', onboarded_on)::DATE AS joined
    FROM partners
    WHERE business_line = 'freight'
),
worked AS (
    SELECT partner_id, month, count(DISTINCT plate) AS trucks
    FROM owners, unnest(vehicles) u(v)
    JOIN hauls ON plate = v.registration_number
    GROUP BY 1, 2
),
months AS (
    SELECT month
    FROM worked
    UNION
    SELECT joined
    FROM owners
    WHERE joined IS NOT NULL
)
SELECT
    m.month,
    (SELECT count(*) FROM owners WHERE joined = m.month) AS onboarded,
    count(w.partner_id) AS active_owners,
    avg(w.trucks) AS trucks_per_owner,
    count(later.partner_id) AS retained,
    (SELECT count(*) FROM owners WHERE joined <= m.month) AS onboarded_so_far,
    100 * retained / nullif(active_owners, 0) AS retention_pct
FROM months m
LEFT JOIN worked w ON w.month = m.month
LEFT JOIN worked later ON later.partner_id = w.partner_id AND later.month = m.month + INTERVAL 1 MONTH
GROUP BY m.month
