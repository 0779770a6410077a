-- How many completed moves were edited after booking, in what, by whom and how late.
-- What edit_adoption returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT *
    FROM move_orders
    WHERE order_status = 'completed' AND shifting_type = 'intra_city' AND package_name NOT ILIKE 'nano%'
),
changes AS (
    SELECT
        created_ts,
        [m FOR m IN coalesce(modifications, []) IF m.category IN ('Locations', 'Items', 'AddOns', 'ShiftingTime')]
            AS made
    FROM moves
),
per_order AS (
    SELECT
        created_ts,
        len(made) AS n,
        [m.category FOR m IN made] AS kinds,
        len([m FOR m IN made IF m.source NOT IN ('customer', 'customer_app_webview')]) AS by_support,
        len([m FOR m IN made IF m.order_phase IN ('after_shifting_started', 'after_pickup_completed')]) AS late
    FROM changes
)
SELECT
    date_trunc('month', created_ts)::DATE AS month,
    count(*) AS orders,
    sum(n)::BIGINT AS edits,
    round(avg(n) + 1e-9, 2) AS edits_per_order,
    round(avg(if(n > 0, 100, 0)) + 1e-9, 2) AS edited_pct,
    round(avg(if('Locations' IN kinds, 100, 0)) + 1e-9, 2) AS location_pct,
    round(avg(if('Items' IN kinds, 100, 0)) + 1e-9, 2) AS items_pct,
    round(avg(if('AddOns' IN kinds, 100, 0)) + 1e-9, 2) AS addons_pct,
    round(avg(if('ShiftingTime' IN kinds, 100, 0)) + 1e-9, 2) AS slot_pct,
    round(avg(if(by_support > 0, 100, 0)) + 1e-9, 2) AS support_pct,
    round(100 * sum(late) / nullif(sum(n), 0) + 1e-9, 2) AS late_edit_pct
FROM per_order
GROUP BY 1
