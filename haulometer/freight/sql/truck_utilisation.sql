-- How full trucks run, per route.
-- What truck_utilisation returns with its defaults, stated for DuckDB.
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
    SELECT *, count(route_id) OVER (PARTITION BY batch_id, route_id) AS on_route
    FROM booked
    JOIN links USING (order_id)
    WHERE state = 3 AND status = 3
),
batches AS (
    SELECT
        (max(pickup_slot_start) + INTERVAL 330 MINUTE)::DATE AS day,
        coalesce(first(route_id ORDER BY on_route DESC, route_id), -1) AS route_id,
        sum(
            round(
                coalesce(
                    list_max([l.chargeable_weight FOR l IN loads IF l.is_active AND l.entry_type = 'OPS_DECLARED']),
                    list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'CUSTOMER_DECLARED']),
                    0
                ) / 1000
            )
        ) AS kg,
        max(list_max([j.weight_capacity FOR j IN jobs IF j.job_status = 6])) AS room
    FROM carried
    GROUP BY batch_id
    HAVING bool_or(batch_status = 2)
)
SELECT
    day,
    route_id,
    count(*) AS trips,
    sum(kg)::BIGINT AS weight_kg,
    sum(room) AS capacity_kg,
    100 * weight_kg / nullif(capacity_kg, 0) AS utilisation_pct
FROM batches
WHERE day IS NOT NULL AND room IS NOT NULL
GROUP BY 1, 2
