-- The rows in each folder of the fact tables, once they are laid out by week.
-- What table_layout returns with its defaults, stated for DuckDB.
WITH dated (fact, times) AS (
    SELECT 'move_leads', [opp_created_ts] FROM move_leads
    UNION ALL
    SELECT
        'move_orders',
        list_append(
            [created_ts, updated_ts, shifting_ts, shifting_started_ts, completed_ts],
            list_max([a.completed_at FOR a IN attempts])
        )
    FROM move_orders
    UNION ALL
    SELECT 'supervisor_actions', [event_ts] FROM supervisor_actions
    UNION ALL
    SELECT 'support_tickets', [created_at] FROM support_tickets
    UNION ALL
    SELECT 'freight_orders', [created_at, updated_at] FROM freight_orders
    UNION ALL
    SELECT 'batch_links', [created_at] FROM batch_links
    UNION ALL
    SELECT 'app_events', [event_timestamp] FROM app_events
    UNION ALL
    SELECT 'heavy_demand', [order_time] FROM heavy_demand
)
SELECT
    fact,
    date_trunc('week', list_min(times))::DATE AS active_from,
    date_trunc('week', list_max(times))::DATE + 6 AS active_to,
    count(*) AS n_rows
FROM dated
GROUP BY 1, 2, 3
