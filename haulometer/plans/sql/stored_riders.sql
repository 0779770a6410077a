-- Each completed order with its current trip, its load and the truck's capacity.
-- What stored_riders returns with its defaults, stated for DuckDB.
WITH links AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status AS link_status, created_at AS linked_at, jobs
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
)
SELECT
    order_id,
    (created_at + INTERVAL 330 MINUTE)::DATE AS day,
    route_id,
    round(
        coalesce(
            list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'OPS_DECLARED' AND l.is_active]),
            list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'CUSTOMER_DECLARED']),
            0
        ) / 1000
    )::BIGINT AS kg,
    batch_id,
    link_status,
    linked_at,
    list_max([j.weight_capacity FOR j IN jobs IF j.job_status = 6]) AS capacity
FROM freight_orders
JOIN links USING (order_id)
WHERE state = 3 AND customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
