-- Whether each month's active partners are regulars or work only now and then.
-- What partner_engagement returns with its defaults, stated for DuckDB.
WITH shifts AS (
    SELECT partner_id, l.day, sum(l.business_login_hours::DECIMAL(18, 9)) AS online
    FROM partners, unnest(login_days) u(l)
    WHERE l.day IS NOT NULL
        AND l.geo_region_id IS NOT NULL
        AND l.tier = 'Tier 1'
        AND l.vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')
    GROUP BY partner_id, l.day, l.geo_region_id
    HAVING online > 0.5
),
monthly AS (
    SELECT date_trunc('month', day)::DATE AS month, count(DISTINCT day) AS worked, sum(online) AS online
    FROM shifts
    GROUP BY month, partner_id
)
SELECT
    month,
    count(*) AS active_partners,
    sum(worked)::BIGINT AS working_days,
    median(worked) AS p50_days,
    quantile_cont(worked, 0.9) AS p90_days,
    avg(if(worked >= 20, 100, 0)) AS regular_pct,
    sum(online) / working_days AS hours_per_day
FROM monthly
GROUP BY month
