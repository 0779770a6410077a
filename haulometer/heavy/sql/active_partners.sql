-- How many drivers put in a real working day.
-- What active_partners returns with its defaults, stated for DuckDB.
WITH working_days AS (
    SELECT partner_id, l.day
    FROM partners, unnest(login_days) u(l)
    WHERE l.day IS NOT NULL
        AND l.geo_region_id IS NOT NULL
        AND l.tier = 'Tier 1'
        AND l.vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')
    GROUP BY partner_id, l.day, l.geo_region_id
    HAVING sum(l.business_login_hours::DECIMAL(18, 9)) > 0.5
)
SELECT date_trunc('month', day)::DATE AS month, count(DISTINCT partner_id) AS active_partners
FROM working_days
GROUP BY 1
