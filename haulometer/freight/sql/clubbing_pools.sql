-- Pools of orders, of any customer, that overlapping suggestions tie together, and their trips.
-- What clubbing_pools returns with its defaults, stated for DuckDB.
WITH RECURSIVE listed AS (
    SELECT DISTINCT c.order_ids AS combo, o.order_id
    FROM freight_orders f, unnest(f.combos) u(c), unnest(string_split(c.order_ids, ',')) m(member)
    JOIN freight_orders o ON o.external_id = trim(member, ' ')
),
neighbours AS (
    SELECT DISTINCT a.order_id AS here, b.order_id AS there
    FROM listed a
    JOIN listed b USING (combo)
    WHERE here != there
),
reached(origin, order_id) AS (
    SELECT here, here
    FROM neighbours
    GROUP BY here
    HAVING here < min(there)
    UNION
    SELECT origin, there
    FROM reached
    JOIN neighbours ON here = order_id
    WHERE there > origin
),
pools AS (
    SELECT order_id, min(origin) AS pool_id
    FROM reached
    GROUP BY 1
),
links AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status, created_at AS linked_at, batch_status, jobs
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
)
SELECT
    pool_id,
    count(*) AS orders,
    count(*) FILTER (state = 3) AS completed,
    count(DISTINCT batch_id) FILTER (state = 3) AS trips
FROM pools
JOIN freight_orders USING (order_id)
LEFT JOIN links USING (order_id)
GROUP BY 1
