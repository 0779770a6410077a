-- Each day's requests against the drivers at work in each region.
-- What heavy_supply_balance returns with its defaults, stated for DuckDB.
WITH asked AS (
    SELECT order_time::DATE AS day, geo_region_id, count(*) AS requests, count(*) FILTER (order_status = 4) AS served
    FROM heavy_demand
    WHERE geo_region_id IS NOT NULL
        AND vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')
        AND tier ILIKE 'Tier 1'
        AND coalesce(order_status, 5) IN (4, 5)
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
    GROUP BY 1, 2
),
shifts AS (
    SELECT l.day, l.geo_region_id
    FROM partners, unnest(login_days) u(l)
    WHERE l.day IS NOT NULL
        AND l.geo_region_id IS NOT NULL
        AND l.tier = 'Tier 1'
        AND l.vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')
    GROUP BY partner_id, l.day, l.geo_region_id
    HAVING sum(l.business_login_hours::DECIMAL(18, 9)) > 0.5
),
working AS (
    SELECT day, geo_region_id, count(*) AS drivers FROM shifts GROUP BY 1, 2
)
SELECT
    day,
    geo_region_id,
    coalesce(requests, 0) AS demand,
    coalesce(served, 0) AS completed,
    coalesce(drivers, 0) AS active_partners,
    active_partners / requests AS partners_per_demand,
    completed / drivers AS orders_per_partner
FROM asked
FULL JOIN working USING (day, geo_region_id)
