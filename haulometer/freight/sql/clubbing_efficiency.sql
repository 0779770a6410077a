-- Orders per trip and utilisation where sharing was possible.
-- What clubbing_efficiency returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
latest AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status, batch_status, jobs
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
),
done AS (
    SELECT
        order_id,
        (pickup_slot_end + INTERVAL 330 MINUTE)::DATE AS slot_day,
        route_id IS NOT NULL AND count(*) OVER (PARTITION BY route_id, slot_day) > 1 AS has_company,
        coalesce(
            list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'OPS_DECLARED' AND l.is_active]),
            list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'CUSTOMER_DECLARED']),
            0
        ) AS grams
    FROM booked
    WHERE state = 3
),
batches AS (
    SELECT
        date_trunc('month', min(slot_day) FILTER (has_company))::DATE AS month,
        count(*) AS riders,
        sum(round(grams / 1000)) AS kg,
        max(list_max([j.weight_capacity FOR j IN jobs IF j.job_status = 6])) AS capacity,
        bool_or(batch_status = 2) AND capacity IS NOT NULL AS measured
    FROM done
    JOIN latest USING (order_id)
    WHERE status = 3
    GROUP BY batch_id
)
SELECT
    month,
    count(*) AS trips,
    count(*) FILTER (riders = 1) AS solo_trips,
    sum(riders)::BIGINT AS orders,
    orders / trips AS orders_per_trip,
    100 * sum(kg) FILTER (measured) / nullif(sum(capacity) FILTER (measured), 0) AS utilisation_pct
FROM batches
WHERE month IS NOT NULL
GROUP BY month
