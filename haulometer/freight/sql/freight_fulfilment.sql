-- Business customers' fulfilment, cancellations and order value, without and with offline orders.
-- What freight_fulfilment returns with its defaults, stated for DuckDB.
WITH lines AS (
    SELECT
        date_trunc('month', created_at + INTERVAL 330 MINUTE)::DATE AS month,
        ['excl_offline', 'incl_offline'] AS bases,
        'app ' || order_id AS id,
        state = 3 AS done,
        state = 4 AS lost,
        coalesce(len(assignments) > 0, false) AS assigned,
        estimated_fare * 0.01 AS revenue
    FROM freight_orders
    JOIN accounts USING (customer_id)
    WHERE frequency IN (1, 2, 3, 4) AND NOT is_internal
    UNION ALL
    SELECT
        try_cast(cells[4] AS DATE),
        ['incl_offline'],
        'sheet ' || cells[1],
        cells[2] = 'completed',
        cells[2] = 'cancelled',
        false,
        if(regexp_full_match(cells[3], '-?\d+(\.\d+)?'), try_cast(cells[3] AS DECIMAL(18, 6)), NULL)
    FROM sheet_rows
    WHERE sheet = 'offline_orders' AND regexp_full_match(cells[4], '\d{4}-\d\d-01')
)
SELECT
    month,
    basis,
    count(DISTINCT id) AS placed,
    count(DISTINCT id) FILTER (done) AS completed,
    count(DISTINCT id) FILTER (lost AND NOT assigned) AS cbdf,
    count(DISTINCT id) FILTER (lost AND assigned) AS cadf,
    round(100 * completed / nullif(placed, 0) + 1e-9, 2) AS fulfilment_pct,
    round(100 * completed / nullif(placed - cbdf, 0) + 1e-9, 2) AS effective_pct,
    round(100 * cbdf / nullif(placed, 0) + 1e-9, 2) AS cbdf_pct,
    round(100 * cadf / nullif(placed, 0) + 1e-9, 2) AS cadf_pct,
    round(coalesce(sum(revenue) FILTER (done), 0) / nullif(completed, 0) + 1e-9, 2) AS aov
FROM lines, unnest(bases) b(basis)
WHERE month IS NOT NULL
GROUP BY 1, 2
