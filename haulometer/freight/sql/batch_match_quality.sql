-- For each completed order, whether operations followed the planner's suggestion.
-- What batch_match_quality returns with its defaults, stated for DuckDB.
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
suggested AS (
    SELECT
        row_number() OVER () AS combo,
        c.*,
        list_distinct([trim(m, ' ') FOR m IN string_split(c.order_ids, ',')]) AS members
    FROM freight_orders, unnest(combos) u(c)
),
listed AS (
    SELECT *, unnest(members) AS external_id
    FROM suggested
),
shortest AS (
    SELECT external_id, members
    FROM listed
    QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY total_distance_km NULLS LAST, order_ids) <= 2
),
actual AS (
    SELECT batch_id, list(external_id) AS aboard
    FROM freight_orders
    JOIN links USING (order_id)
    GROUP BY 1
)
SELECT
    order_id,
    batch_id,
    CASE
        WHEN batch_id IS NULL THEN 'NO_BATCH'
        WHEN count(members) = 0 THEN 'NO_SUGGESTION'
        WHEN bool_or(list_sort(members) = list_sort(aboard)) THEN 'FULL_MATCH'
        WHEN max(len(list_intersect(members, aboard))) > 1 THEN 'PARTIAL_MATCH'
        ELSE 'NO_MATCH'
    END AS match_class
FROM booked
LEFT JOIN links USING (order_id)
LEFT JOIN actual USING (batch_id)
LEFT JOIN shortest USING (external_id)
WHERE state = 3
GROUP BY 1, 2
