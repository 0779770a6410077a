-- One retention figure per customer type for 1, 3, 6 and 12 months, ignoring the month that is still open.
-- What pooled_retention returns with its defaults, stated for DuckDB.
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
seen AS (
    SELECT
        customer_id,
        customer_type AS kind,
        min(month) AS cohort,
        list(month) AS history
    FROM done
    GROUP BY 1, 2
)
SELECT
    customer_type,
    month_offset,
    count(customer_id) AS eligible,
    count(*) FILTER ((cohort + to_months(month_offset))::DATE IN history) AS retained,
    100 * retained / nullif(eligible, 0) AS retention_pct
FROM unnest(['Business', 'Personal']) t(customer_type)
CROSS JOIN unnest([1, 3, 6, 12]) o(month_offset)
LEFT JOIN seen ON kind = customer_type AND cohort + to_months(month_offset) < '2026-08-01'
GROUP BY 1, 2
