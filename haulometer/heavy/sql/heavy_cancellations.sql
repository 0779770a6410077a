-- Whether requests are lost before or after a vehicle is found, and who is responsible, by category.
-- What heavy_cancellations returns with its defaults, stated for DuckDB.
WITH requests AS (
    SELECT *, date_trunc('month', order_time)::DATE AS month, coalesce(order_status, 5) AS status
    FROM heavy_demand
    WHERE tier ILIKE 'tier 1'
        AND vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
judged AS (
    SELECT
        *,
        status = 5 AND fo_driver_id IS NOT NULL AS lost_after,
        if(vehicle_mapping = '10ft', if(geo_region_id = 2, '10ft region 2', '10ft other'), NULL) AS split
    FROM requests
    WHERE status IN (4, 5)
)
SELECT
    month,
    category,
    count(*) AS placed,
    avg(if(status = 5 AND NOT lost_after, 100, 0)) AS cbdf_pct,
    avg(if(lost_after, 100, 0)) AS cadf_pct,
    avg(if(lost_after AND cancel_attribution ILIKE 'customer', 100, 0)) AS cac_pct,
    avg(if(lost_after AND cancel_attribution ILIKE 'partner', 100, 0)) AS pac_pct,
    avg(if(lost_after AND cancel_attribution ILIKE 'platform', 100, 0)) AS poac_pct
FROM judged, unnest(['all', vehicle_mapping, split]) c(category)
WHERE category IS NOT NULL
GROUP BY 1, 2
