-- Orders per trip and next-day trips for each corridor of routes.
-- What corridor_clubbing returns with its defaults, stated for DuckDB.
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
    SELECT
        batch_id,
        coalesce(corridor, trim(route_name, ' '), 'Unknown') AS corridor,
        min(month) OVER trip AS month,
        min(day) OVER trip < (min(pickup_slot_start) OVER trip + INTERVAL 330 MINUTE)::DATE AS ahead
    FROM booked
    JOIN links USING (order_id)
    LEFT JOIN routes USING (route_id)
    WHERE state = 3 AND status = 3
    WINDOW trip AS (PARTITION BY batch_id)
)
SELECT
    month,
    corridor,
    count(*) AS orders,
    count(DISTINCT batch_id) AS trips,
    orders / trips AS orders_per_trip,
    100 * count(DISTINCT batch_id) FILTER (ahead) / trips AS next_day_pct
FROM carried
GROUP BY 1, 2
