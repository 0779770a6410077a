-- How many vehicles work, how many trips each runs, and what owners earn.
-- What fleet_activity returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
latest AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status, batch_status, jobs
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
),
costs AS (
    SELECT cells[1] AS external_id, cells[4]::DOUBLE AS cost
    FROM sheet_rows
    WHERE sheet = 'trip_log' AND regexp_full_match(cells[4], '-?\d+(\.\d+)?')
),
batches AS (
    SELECT
        min(month) AS month,
        max(cost) AS payout,
        flatten(list([a.registration_number FOR a IN assignments IF a.is_active])) AS plates
    FROM booked
    JOIN latest USING (order_id)
    LEFT JOIN costs USING (external_id)
    WHERE state = 3 AND status = 3
    GROUP BY batch_id
)
SELECT
    month,
    count(*) AS trips,
    count(payout) AS paid_trips,
    len(list_distinct(flatten(list(plates)))) AS active_vehicles,
    coalesce(sum(payout), 0) AS earnings,
    trips / nullif(active_vehicles, 0) AS trips_per_vehicle,
    earnings / nullif(paid_trips, 0) AS earnings_per_trip,
    earnings / nullif(active_vehicles, 0) AS earnings_per_vehicle
FROM batches
GROUP BY month
