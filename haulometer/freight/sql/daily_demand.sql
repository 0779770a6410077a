-- Orders placed and completed, and their quoted revenue, by booking day.
-- What daily_demand returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
)
SELECT
    day,
    count(*) AS placed,
    count(*) FILTER (state = 3) AS completed,
    round(coalesce(sum(estimated_fare) FILTER (state = 3), 0) / 100)::BIGINT AS est_rev
FROM booked
GROUP BY day
