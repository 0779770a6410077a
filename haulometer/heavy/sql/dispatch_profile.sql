-- How the search for a driver performs through the hours of the day.
-- What dispatch_profile returns with its defaults, stated for DuckDB.
WITH requests AS (
    SELECT *, date_trunc('month', order_time)::DATE AS month, coalesce(order_status, 5) AS status
    FROM heavy_demand
    WHERE tier ILIKE 'tier 1'
        AND vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
timed AS (
    SELECT *, (epoch_us(arrived_at - INTERVAL 330 MINUTE) - fo_trip_accepted_time * 1000000) / 6e7 AS approach
    FROM requests
)
SELECT
    month,
    hour(order_time)::INT AS hour,
    count(*) AS demand,
    sum(coalesce(dispatch.fetched, 0))::BIGINT AS fetched,
    sum(coalesce(dispatch.ranked, 0))::BIGINT AS ranked,
    sum(coalesce(dispatch.notified, 0))::BIGINT AS notified,
    avg(if(status = 4, 100, 0)) AS fulfilment_pct,
    100 * sum(coalesce(dispatch.accepted, 0))
        / nullif(sum(coalesce(dispatch.accepted, 0) + coalesce(dispatch.rejected, 0)), 0) AS acceptance_pct,
    median(approach) FILTER (fo_trip_accepted_time > 0 AND approach >= 0) AS p50_arrival_minutes
FROM timed
WHERE status IN (4, 5)
GROUP BY 1, 2
