-- How much of each month's business is repeat business, and how often its customers order.
-- What repeat_and_frequency returns with its defaults, stated for DuckDB.
WITH done AS (
    SELECT
        *,
        (created_at + INTERVAL 330 MINUTE)::DATE AS day,
        date_trunc('month', day)::DATE AS month,
        if(frequency IN (1, 2, 3, 4), 'Business', 'Personal') AS customer_type
    FROM freight_orders
    LEFT JOIN accounts USING (customer_id)
    WHERE state = 3 AND customer_id IS NOT NULL AND is_internal IS NOT TRUE
),
numbered AS (
    SELECT month, customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS nth
    FROM done
),
monthly AS (
    SELECT month, count(*) AS n, count(*) FILTER (nth > 1) AS repeats
    FROM numbered
    GROUP BY month, customer_id
)
SELECT
    month,
    sum(n)::BIGINT AS orders,
    count(*) AS customers,
    avg(if(repeats > 0, 100, 0)) AS repeat_customer_pct,
    100 * sum(repeats) / orders AS repeat_order_pct,
    avg(if(n = 1, 100, 0)) AS one_pct,
    avg(if(n IN (2, 3), 100, 0)) AS two_three_pct,
    avg(if(n IN (4, 5), 100, 0)) AS four_five_pct,
    avg(if(n BETWEEN 6 AND 10, 100, 0)) AS six_ten_pct,
    avg(if(n > 10, 100, 0)) AS over_ten_pct
FROM monthly
GROUP BY month
