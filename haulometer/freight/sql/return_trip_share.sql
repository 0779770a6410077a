-- How many trips bring a truck home; two_way_only looks just at routes that run in both directions.
-- What return_trip_share returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
links AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status, created_at AS linked_at, batch_status, jobs
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
),
carried AS (
    SELECT batch_id, linked_at, assignments, if(is_active = 'True', drop_city, NULL) AS bound_for
    FROM booked
    JOIN links USING (order_id)
    LEFT JOIN routes USING (route_id)
    WHERE state = 3
),
plated AS (
    SELECT batch_id, linked_at, bound_for, a.registration_number AS plate
    FROM carried, unnest(assignments) u(a)
    WHERE a.is_active
),
in_turn AS (
    SELECT
        plate,
        batch_id,
        lag(min(linked_at)) OVER (PARTITION BY plate ORDER BY min(linked_at), batch_id) AS earlier_trip
    FROM plated
    GROUP BY 1, 2
),
zones AS (
    SELECT v.registration_number AS plate, v.service_zone_name AS bound_for
    FROM partners, unnest(vehicles) u(v)
    WHERE v.service_zone_type = 'PICKUP'
),
homecomings AS (
    SELECT batch_id
    FROM plated
    JOIN in_turn USING (plate, batch_id)
    JOIN zones USING (plate, bound_for)
    WHERE linked_at > earlier_trip
)
SELECT
    (linked_at + INTERVAL 330 MINUTE)::DATE AS day,
    count(DISTINCT batch_id) AS trips,
    count(DISTINCT batch_id) FILTER (is_return) AS return_trips,
    100 * return_trips / trips AS return_pct
FROM (SELECT *, batch_id IN (FROM homecomings) AS is_return FROM carried)
GROUP BY 1
