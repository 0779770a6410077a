-- Demand and fulfilment with all tries at sending one shipment counted once.
-- What unique_demand_chains returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
paired AS (
    SELECT
        *,
        [pickup_lat, pickup_lng, drop_lat, drop_lng] AS a,
        lag(a) OVER timeline AS b,
        row_number() OVER timeline AS place,
        lag(state) OVER timeline != 3 AND day - lag(day) OVER timeline <= 1 AS may_follow
    FROM booked
    WHERE state != 4 OR date_diff('second', created_at, list_min([c.created_at FOR c IN cancellations])) > 60
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY created_at, external_id)
),
spaced AS (
    SELECT
        *,
        [
            12742000 * asin(
                sqrt(
                    sin(radians(a[i] - b[i]) / 2) ^ 2
                        + cos(radians(a[i])) * cos(radians(b[i])) * sin(radians(a[i + 1] - b[i + 1]) / 2) ^ 2
                )
            )
            FOR i IN [1, 3]
        ] AS metres
    FROM paired
),
heads AS (
    SELECT *
    FROM spaced
    WHERE (may_follow AND metres[1] <= 100 AND metres[2] <= 100) IS NOT TRUE
),
chains AS (
    SELECT
        h.order_id AS first_order_id,
        h.customer_id,
        h.day,
        count(*) AS orders,
        bool_or(p.state = 3) AS fulfilled
    FROM paired p
    ASOF JOIN heads h ON p.customer_id = h.customer_id AND p.place >= h.place
    GROUP BY 1, 2, 3
)
SELECT
    day,
    count(*) AS unique_demand,
    count(*) FILTER (fulfilled) AS fulfilled,
    avg(if(fulfilled, 100, 0)) AS fulfilment_pct
FROM chains
GROUP BY day
