-- Whether trips planned a day ahead are shared more than same-day ones, and how common each is.
-- What batch_delivery_mix returns with its defaults, stated for DuckDB.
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
batches AS (
    SELECT
        min(month) AS month,
        count(*) AS n,
        if(min(day) < (min(pickup_slot_start) + INTERVAL 330 MINUTE)::DATE, 'next_day', 'same_day') AS delivery_type
    FROM booked
    JOIN links USING (order_id)
    WHERE state = 3 AND status = 3
    GROUP BY batch_id
)
SELECT
    month,
    delivery_type,
    count(*) AS trips,
    sum(n)::BIGINT AS orders,
    avg(n) AS orders_per_trip,
    100 * trips / sum(trips) OVER (PARTITION BY month) AS trip_share_pct
FROM batches
GROUP BY 1, 2
