-- The ten busiest routes of the last seven days, the rest together, and the total.
-- What route_scorecard returns with its defaults, stated for DuckDB.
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
)
SELECT
    line::INT AS position,
    if(line <= 10, any_value(route), if(line = 11, 'Other routes', 'All routes')) AS route,
    coalesce(sum(placed), 0)::BIGINT AS placed,
    coalesce(sum(completed), 0)::BIGINT AS completed,
    coalesce(sum(net), 0)::BIGINT AS net,
    coalesce(sum(gross), 0)::BIGINT AS gross,
    100 * sum(completed) / sum(placed) AS fulfilment_pct,
    100 * sum(completed) / nullif(sum(placed - quick), 0) AS fulfilment_excl_quick_pct,
    sum(quoted) / nullif(sum(completed), 0) AS aov
FROM range(1, 13) r(line)
LEFT JOIN ranked ON line IN (least(place, 11), 12)
WHERE line > 10 OR place IS NOT NULL
GROUP BY line
