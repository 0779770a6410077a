-- Net and gross revenue by the day on which orders were settled.
-- What daily_revenue returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
)
SELECT
    (updated_at + INTERVAL 330 MINUTE)::DATE AS day,
    count(*) AS orders,
    round(sum(f.total_fare) / 100)::BIGINT AS net,
    round(sum(f.total_fare + f.discount_amount_minor_units) / 100)::BIGINT AS gross
FROM booked, unnest(fares) u(f)
WHERE state = 3 AND f.is_current_fare
GROUP BY 1
