-- How often an order is moved to another vehicle.
-- What reallocation_rate returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
given AS (
    SELECT month, order_id, route_id, count(DISTINCT a.registration_number) AS vehicles
    FROM booked, unnest(assignments) u(a)
    GROUP BY ALL
),
placed AS (
    SELECT month, vehicles, unnest(list_distinct(['Network', if(is_active = 'True', pickup_city, NULL)])) AS city
    FROM given
    LEFT JOIN routes USING (route_id)
    WHERE vehicles > 0
)
SELECT
    month,
    city,
    count(*) AS assigned,
    count(*) FILTER (vehicles > 1) AS reallocated,
    100 * reallocated / assigned AS reallocation_pct
FROM placed
GROUP BY month, city
