-- Publish the daily freight digest and return its four headline metrics.
-- What freight_daily_digest returns with its defaults, stated for DuckDB.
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
        round(sum(estimated_fare) FILTER (state = 3) / 100) AS quoted
    FROM booked
    GROUP BY 1
    UNION ALL BY NAME
    SELECT
        (updated_at + INTERVAL 330 MINUTE)::DATE AS day,
        count(*) AS fares,
        round(sum(f.total_fare) / 100) AS net
    FROM booked, unnest(fares) u(f)
    WHERE state = 3 AND f.is_current_fare
    GROUP BY 1
),
windows(period, is_now, opens, closes) AS (
    VALUES
        ('day', true, DATE '2026-07-30', DATE '2026-07-30'),
        ('day', false, '2026-07-23', '2026-07-23'),
        ('wtd', true, '2026-07-27', '2026-07-30'),
        ('wtd', false, '2026-06-29', '2026-07-02'),
        ('mtd', true, '2026-07-01', '2026-07-30'),
        ('mtd', false, '2026-06-01', '2026-06-30')
),
measured AS (
    SELECT
        metric,
        period,
        is_now,
        CASE metric
            WHEN 'orders' THEN coalesce(sum(fares), 0)
            WHEN 'net' THEN coalesce(sum(net), 0)
            WHEN 'fulfilment' THEN 100 * sum(completed) / sum(placed)
            ELSE coalesce(sum(quoted), 0) / nullif(sum(completed), 0)
        END AS v
    FROM windows
    LEFT JOIN days ON day BETWEEN opens AND closes, unnest(['orders', 'net', 'fulfilment', 'aov']) m(metric)
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT
        metric,
        period,
        max(v) FILTER (is_now) AS value,
        max(v) FILTER (NOT is_now) AS prior,
        if(metric = 'fulfilment', value - prior, 100 * (value - prior) / nullif(prior, 0)) AS change
    FROM measured
    GROUP BY 1, 2
)
SELECT
    *,
    CASE
        WHEN abs(round(change, 9)) <= if(metric = 'fulfilment', 1, 2) THEN 'warn'
        WHEN change > 0 THEN 'good'
        WHEN change < 0 THEN 'crit'
    END AS band
FROM compared
WHERE (SELECT max(created_at) FROM freight_orders) >= '2026-07-30 17:30:00'
