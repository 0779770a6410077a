-- Whether new freight customers are new to the marketplace or came over from moves or heavy vehicles.
-- What acquisition_source returns with its defaults, stated for DuckDB.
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
purchases(customer_id, line, precedence, made) AS (
    SELECT customer_id, 'freight', 1, created_at + INTERVAL 330 MINUTE
    FROM done
    UNION ALL
    SELECT customer_id, 'moving', 2, created_ts
    FROM move_orders
    WHERE order_status = 'completed'
    UNION ALL
    SELECT customer_id, 'heavy', 3, order_time
    FROM heavy_demand
    WHERE order_status = 4
),
firsts AS (
    SELECT customer_id, first(line ORDER BY made, precedence) AS first_line
    FROM purchases
    GROUP BY 1
),
newcomers AS (
    SELECT customer_id, customer_type, min(month) AS month
    FROM done
    GROUP BY 1, 2
)
SELECT
    month,
    customer_type,
    first_line,
    count(*) AS customers,
    100 * customers / sum(customers) OVER (PARTITION BY month, customer_type) AS share_pct
FROM newcomers
JOIN firsts USING (customer_id)
GROUP BY 1, 2, 3
