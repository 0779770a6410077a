-- Fulfilment with a customer's orders of the same hour and places counted once.
-- What clustered_demand returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
grouped AS (
    SELECT
        min(month) AS month,
        count(*) AS n,
        count(*) FILTER (state = 3) AS done
    FROM booked
    WHERE pickup_lat + pickup_lng + drop_lat + drop_lng IS NOT NULL
    GROUP BY
        customer_id,
        date_trunc('hour', created_at),
        [round(c::DECIMAL(18, 9), 3) FOR c IN [pickup_lat, pickup_lng, drop_lat, drop_lng]]
)
SELECT
    month,
    count(*) AS clusters,
    sum(n)::BIGINT AS orders,
    sum(done)::BIGINT AS completed,
    count(*) FILTER (done > 0) AS fulfilled,
    100 * completed / clusters AS as_written_pct,
    100 * fulfilled / clusters AS corrected_pct
FROM grouped
GROUP BY month
