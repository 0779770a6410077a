-- Who is behind cancellations before and after a driver is found.
-- What cancellation_attribution returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
described AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY month) AS placed,
        list_min([c.created_at FOR c IN cancellations]) AS ended,
        lower(array_to_string([c.reason FOR c IN cancellations], '|')) AS reasons,
        len([a FOR a IN assignments IF a.is_active AND a.vehicle_name IS NOT NULL]) > 0 AS had_driver
    FROM booked
),
counted AS (
    SELECT
        month,
        placed,
        unnest([if(had_driver, 'after_driver', 'before_driver'), 'all']) AS stage,
        CASE
            WHEN reasons LIKE '%driver%' THEN if(had_driver, 'partner', 'platform')
            WHEN reasons LIKE '%too long%' THEN 'platform'
            WHEN regexp_matches(reasons, 'mistake|cheaper|not ready|wrong weight') THEN 'customer'
            ELSE 'unknown'
        END AS party
    FROM described
    WHERE state = 4 AND (ended IS NULL OR date_diff('second', created_at, ended) > 60)
)
SELECT
    month,
    stage,
    party,
    count(*) AS cancelled,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY month, stage) AS share_pct,
    100 * count(*) / max(placed) AS placed_pct
FROM counted
GROUP BY 1, 2, 3
