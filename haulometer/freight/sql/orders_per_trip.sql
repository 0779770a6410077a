-- How many orders a trip carries, solo trips included, per route.
-- What orders_per_trip returns with its defaults, stated for DuckDB.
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
        min(day) AS day,
        coalesce(first(route_id ORDER BY on_route DESC, route_id), -1) AS route_id,
        count(*) AS n
    FROM carried
    GROUP BY batch_id
)
SELECT
    day,
    route_id,
    count(*) AS trips,
    sum(n)::BIGINT AS orders,
    avg(n) AS orders_per_trip
FROM batches
GROUP BY 1, 2
