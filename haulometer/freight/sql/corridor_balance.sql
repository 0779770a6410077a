-- How evenly the last seven days' traffic ran both ways in the busiest corridors.
-- What corridor_balance returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
placed AS (
    SELECT
        route_label AS route,
        count(*) AS placed,
        count(*) FILTER (state = 3) AS completed,
        count(*) FILTER (state != 3 AND date_diff('second', created_at, updated_at) <= 60) AS quick,
        round(coalesce(sum(estimated_fare) FILTER (state = 3), 0) / 100) AS quoted
    FROM booked
    JOIN routes USING (route_id)
    WHERE day BETWEEN '2026-07-24' AND '2026-07-30'
    GROUP BY 1
),
paid AS (
    SELECT
        route_label AS route,
        sum(f.total_fare) AS charged,
        sum(f.total_fare + f.discount_amount_minor_units) AS listed
    FROM booked
    JOIN routes USING (route_id), unnest(fares) u(f)
    WHERE state = 3
        AND f.is_current_fare
        AND (updated_at + INTERVAL 330 MINUTE)::DATE BETWEEN '2026-07-24' AND '2026-07-30'
    GROUP BY 1
),
ranked AS (
    SELECT
        *,
        round(coalesce(charged, 0) / 100) AS net,
        round(coalesce(listed, 0) / 100) AS gross,
        row_number() OVER (ORDER BY completed DESC, net DESC, route) AS place
    FROM placed
    LEFT JOIN paid USING (route)
),
legs AS (
    SELECT
        place,
        completed,
        regexp_extract(route, '^([^-]*)-(.*)', 1) AS a,
        regexp_extract(route, '^([^-]*)-(.*)', 2) AS b,
        ['Varnika', 'Kesavati', 'Mirapol', 'Tulsagar', 'Oranpet'] AS hubs
    FROM ranked
    WHERE contains(route, '-')
)
SELECT
    there.a AS origin,
    there.b AS destination,
    if(back.a IS NULL, 'one_way', 'two_way') AS kind,
    there.completed AS forward,
    back.completed AS backward,
    100 * back.completed / nullif(there.completed + back.completed, 0) AS return_pct
FROM legs there
LEFT JOIN legs back ON back.a = there.b AND back.b = there.a
WHERE least(there.place, back.place) <= 30
    AND (
        back.a IS NULL
            OR (coalesce(list_position(there.hubs, there.a), 9), there.a)
                <= (coalesce(list_position(there.hubs, there.b), 9), there.b)
    )
QUALIFY row_number() OVER (
    PARTITION BY kind ORDER BY there.completed + coalesce(back.completed, 0) DESC, least(there.place, back.place)
) <= if(kind = 'two_way', 8, 3)
