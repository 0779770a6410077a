-- Why and through whom orders are cancelled, and how long they had lived.
-- What cancellation_profile returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
memberships AS (
    SELECT order_id, 'all' AS dimension, 'all' AS member
    FROM booked
    UNION
    SELECT order_id, 'reason', coalesce(if(c.reason ILIKE 'other%', 'Text Box', c.reason), 'Unknown')
    FROM booked, unnest(cancellations) u(c)
    UNION
    SELECT order_id, 'source', coalesce(c.cancellation_source::VARCHAR, 'Unknown')
    FROM booked, unnest(cancellations) u(c)
),
lives AS (
    SELECT month, dimension, member, date_diff('second', created_at, updated_at) / 60 AS life
    FROM booked
    JOIN memberships USING (order_id)
    WHERE state = 4
)
SELECT
    month,
    dimension,
    member,
    count(*) AS orders,
    avg(life) AS mean_minutes,
    median(life) AS p50_minutes,
    quantile_cont(life, 0.9) AS p90_minutes,
    count(*) FILTER (life <= 5) AS upto_5,
    count(*) FILTER (life <= 15) - upto_5 AS upto_15,
    count(*) FILTER (life <= 30) - upto_5 - upto_15 AS upto_30,
    count(*) FILTER (life > 30) AS over_30
FROM lives
GROUP BY 1, 2, 3
