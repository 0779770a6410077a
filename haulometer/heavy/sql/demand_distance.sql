-- The estimated length of each request's trip, from its fare or else its quotation.
-- What demand_distance returns with its defaults, stated for DuckDB.
WITH requests AS (
    SELECT *, date_trunc('month', order_time)::DATE AS month, coalesce(order_status, 5) AS status
    FROM heavy_demand
    WHERE tier ILIKE 'tier 1'
        AND vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
quoted AS (
    SELECT q.uuid AS quotation_uuid, max(q.google_distance_in_kms) AS quotation_km
    FROM heavy_demand, unnest(quotations) u(q)
    GROUP BY 1
),
parsed AS (
    SELECT
        *,
        try(so_quotation ->> 'quotation_uuid') AS quotation_uuid,
        list_max([f.travel_distance FOR f IN fares IF f.fare_type = 1 AND f.is_current]) AS fare_km
    FROM requests
),
measured AS (
    SELECT
        *,
        coalesce(fare_km, quotation_km) AS distance_km,
        if(distance_km IS NULL OR status NOT IN (4, 5), 'unknown', if(distance_km < 100, '<100km', '>=100km'))
            AS distance_bucket,
        if(vehicle_mapping != '10ft', vehicle_mapping, if(geo_region_id = 2, '10ft region 2', '10ft other')) AS split
    FROM parsed
    LEFT JOIN quoted USING (quotation_uuid)
)
SELECT unique_id, month, status = 4 AS completed, quotation_uuid, fare_km, quotation_km, distance_km, distance_bucket
FROM measured
WHERE status IN (4, 5)
