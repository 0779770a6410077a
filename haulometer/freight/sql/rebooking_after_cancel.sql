-- For each cancelled order, whether and how soon the customer booked again.
-- What rebooking_after_cancel returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
located AS (
    SELECT
        order_id,
        customer_id,
        state,
        created_at,
        day,
        list_min([c.created_at FOR c IN cancellations]) AS ended,
        if(
            pickup_lat + pickup_lng + drop_lat + drop_lng IS NULL,
            NULL,
            [round(c::DECIMAL(18, 9), 3) FOR c IN [pickup_lat, pickup_lng, drop_lat, drop_lng]]::VARCHAR
        ) AS places
    FROM booked
),
followed AS (
    SELECT
        o.order_id,
        o.ended,
        count(*) FILTER (n.day = o.day) > 0 AS reordered_same_day,
        count(*) FILTER (n.day = o.day AND n.state = 3) > 0 AS completed_same_day,
        min({'made': n.created_at, 'id': n.order_id}) FILTER (n.places = o.places) AS again
    FROM located o
    LEFT JOIN located n ON n.customer_id = o.customer_id AND (n.created_at, n.order_id) > (o.created_at, o.order_id)
    WHERE o.state = 4
    GROUP BY 1, 2
)
SELECT
    order_id,
    reordered_same_day,
    completed_same_day,
    again.id AS rebooking_id,
    CASE
        WHEN again.id IS NULL THEN 'never'
        WHEN ended IS NULL THEN 'unknown'
        WHEN again.made <= ended + INTERVAL 1 HOUR THEN '1h'
        WHEN again.made <= ended + INTERVAL 6 HOUR THEN '6h'
        WHEN again.made <= ended + INTERVAL 24 HOUR THEN '24h'
        WHEN again.made <= ended + INTERVAL 48 HOUR THEN '48h'
        WHEN again.made <= ended + INTERVAL 7 DAY THEN '7d'
        ELSE 'later'
    END AS latency
FROM followed
