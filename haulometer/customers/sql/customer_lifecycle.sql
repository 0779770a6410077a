-- New, retained, reactivated and lapsing customers, by month and by week.
-- What customer_lifecycle returns with its defaults, stated for DuckDB.
WITH done AS (
    SELECT
        *,
        (created_at + INTERVAL 330 MINUTE)::DATE AS day,
        date_trunc('month', day)::DATE AS month,
        if(frequency IN (1, 2, 3, 4), 'Business', 'Personal') AS customer_type
    FROM freight_orders
    LEFT JOIN accounts USING (customer_id)
    WHERE state = 3 AND customer_id IS NOT NULL AND is_internal IS NOT TRUE
),
periods AS (
    SELECT DISTINCT
        customer_id,
        customer_type,
        grain,
        date_trunc(grain, day)::DATE AS period_start,
        ('1 ' || grain)::INTERVAL AS step
    FROM done, unnest(['month', 'week']) g(grain)
),
seen AS (
    SELECT *, list(period_start) OVER (PARTITION BY customer_id, grain) AS history
    FROM periods
)
SELECT
    grain,
    period_start,
    customer_type,
    count(*) AS active,
    count(*) FILTER (period_start = list_min(history)) AS new_customers,
    count(*) FILTER ((period_start - step)::DATE IN history) AS retained,
    active - new_customers - retained AS reactivated,
    count(*) FILTER ((period_start + step)::DATE NOT IN history) AS lapsing,
    100 * (active - retained) / active AS arrived_pct,
    100 * lapsing / active AS lapsing_pct
FROM seen
GROUP BY 1, 2, 3
