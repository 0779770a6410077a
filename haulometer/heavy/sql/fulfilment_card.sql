-- Allocation, fulfilment and unique fulfilment together, by vehicle category and distance.
-- What fulfilment_card returns with its defaults, stated for DuckDB.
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
),
paired AS (
    SELECT
        *,
        [from_address_lat, from_address_long, to_address_lat, to_address_long] AS a,
        lead(a) OVER timeline AS b,
        date_diff('minute', order_time, lead(order_time) OVER timeline) AS gap
    FROM measured
    WHERE status IN (4, 5)
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_time, unique_id)
),
judged AS (
    SELECT
        *,
        [
            12742000 * asin(
                sqrt(
                    sin(radians(a[i] - b[i]) / 2) ^ 2
                        + cos(radians(a[i])) * cos(radians(b[i])) * sin(radians(a[i + 1] - b[i + 1]) / 2) ^ 2
                )
            )
            FOR i IN [1, 3]
        ] AS metres
    FROM paired
),
counted AS (
    SELECT
        month,
        category,
        distance_bucket,
        count(*) AS placed,
        count(fo_driver_id) AS allocated,
        placed - count(*) FILTER (status = 5 AND gap <= 60 AND metres[1] <= 100 AND metres[2] <= 100) AS unique_demand,
        count(*) FILTER (status = 4) AS completed
    FROM judged, unnest(list_distinct(['all', vehicle_mapping, split])) c(category)
    GROUP BY 1, 2, 3
)
SELECT
    *,
    round(allocated / placed + 1e-11, 4) AS allocation,
    round(completed / placed + 1e-11, 4) AS fulfilment,
    round(completed / nullif(unique_demand, 0) + 1e-11, 4) AS unique_fulfilment
FROM counted
