-- Orders of any state in the test and control arms of each route experiment.
-- What experiment_arms returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
exposed AS (
    SELECT customer_id, (min(event_timestamp) + INTERVAL 330 MINUTE)::DATE AS since
    FROM app_events
    WHERE event_name IN ('vehicles_loaded', 'quote_viewed', 'booknow_clicked')
    GROUP BY 1
),
assigned AS (
    SELECT
        customer_id,
        x.experiment_key,
        bool_or(x.arm IN ('Target Group', 'TG', 'TG1')) AS in_test,
        bool_or(x.arm IN ('Control Group', 'control', 'Control')) AS in_control
    FROM accounts, unnest(experiments) u(x)
    GROUP BY 1, 2
)
SELECT
    experiment_key,
    CASE
        WHEN (go_live <= day AND since <= day) IS NOT TRUE THEN 'outside'
        WHEN in_test THEN 'test'
        WHEN in_control THEN 'control'
        ELSE 'outside'
    END AS arm,
    count(*) AS orders,
    count(DISTINCT customer_id) AS users,
    orders / users AS orders_per_user,
    avg(if(state = 3, 100, 0)) AS completion_pct,
    avg(if(state = 4, 100, 0)) AS cancel_pct
FROM booked
JOIN routes USING (route_id)
LEFT JOIN exposed USING (customer_id)
LEFT JOIN assigned USING (customer_id, experiment_key)
WHERE experiment_key IS NOT NULL
GROUP BY 1, 2
