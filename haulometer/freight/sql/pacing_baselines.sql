-- Bookings, fulfilment and order value so far against their three- and six-month baselines.
-- What pacing_baselines returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
days AS (
    SELECT
        day,
        count(*) AS placed,
        count(*) FILTER (state = 3) AS completed,
        round(coalesce(sum(estimated_fare) FILTER (state = 3), 0) / 100) AS quoted
    FROM booked
    GROUP BY day
),
windows(period, back, is_short, opens, closes) AS (
    SELECT 'day', n, n <= 90, DATE '2026-07-30' - n::INT AS d, d
    FROM range(181) r(n)
    UNION ALL
    SELECT 'wtd', n, n <= 13, DATE '2026-07-27' - 7 * n::INT AS d, d + 3
    FROM range(27) r(n)
    UNION ALL
    SELECT 'mtd', n, n <= 3, make_date(2026, 7 - n, 1) AS d, least(d + 29, last_day(d))
    FROM range(7) r(n)
),
summed AS (
    SELECT
        metric,
        period,
        back,
        is_short,
        back > 0 AND count(day) = closes - opens + 1 AS kept,
        coalesce(sum(CASE metric WHEN 'placed' THEN placed WHEN 'fulfilment' THEN 100 * completed ELSE quoted END), 0)
            AS top,
        CASE metric WHEN 'placed' THEN 1 WHEN 'fulfilment' THEN sum(placed) ELSE sum(completed) END AS bottom
    FROM windows
    LEFT JOIN days ON day BETWEEN opens AND closes, unnest(['placed', 'fulfilment', 'aov']) m(metric)
    GROUP BY metric, period, back, is_short, opens, closes
)
SELECT
    metric,
    period,
    sum(top) FILTER (back = 0) / nullif(sum(bottom) FILTER (back = 0), 0) AS value,
    sum(top) FILTER (kept AND is_short) / nullif(sum(bottom) FILTER (kept AND is_short), 0) AS short_baseline,
    sum(top) FILTER (kept) / nullif(sum(bottom) FILTER (kept), 0) AS long_baseline,
    (count(*) FILTER (kept AND is_short))::INT AS short_windows,
    (count(*) FILTER (kept))::INT AS long_windows
FROM summed
GROUP BY 1, 2
