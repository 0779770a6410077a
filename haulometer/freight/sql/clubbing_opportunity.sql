-- How much trip sharing was possible, and how much of it happened.
-- What clubbing_opportunity returns with its defaults, stated for DuckDB.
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
locked AS (
    SELECT DISTINCT ON (external_id) external_id, members
    FROM listed
    ORDER BY order_count DESC NULLS LAST, inserted_at DESC NULLS LAST, order_ids
),
done AS (
    SELECT external_id, batch_id, route_id, (pickup_slot_end + INTERVAL 330 MINUTE)::DATE AS slot_day
    FROM booked
    LEFT JOIN links USING (order_id)
    WHERE state = 3
),
judged AS (
    SELECT
        slot_day,
        count(batch_id) OVER (PARTITION BY batch_id) > 1 AS shared,
        count(route_id) OVER (PARTITION BY route_id, slot_day) > 1 AS alongside,
        external_id IN (
            SELECT external_id
            FROM locked, unnest(members) m(other)
            WHERE other != external_id AND other IN (SELECT external_id FROM done)
        ) AS possible
    FROM done
)
SELECT
    date_trunc('month', slot_day)::DATE AS month,
    count(*) AS completed,
    count(*) FILTER (possible) AS clubbable,
    count(*) FILTER (possible AND shared) AS clubbed,
    count(*) FILTER (alongside) AS overlapping,
    100 * clubbable / completed AS potential_pct,
    100 * clubbed / completed AS realised_pct,
    100 * overlapping / completed AS opportunity_pct,
    100 * (clubbable - clubbed) / nullif(clubbable, 0) AS gap_pct
FROM judged
WHERE slot_day IS NOT NULL
GROUP BY 1
