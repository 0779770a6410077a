-- Whether each feed has been loaded to the end of each report day.
-- What feed_freshness returns with its defaults, stated for DuckDB.
WITH feeds(feed, latest_local) AS (
    SELECT 'freight_orders', max(created_at) + INTERVAL 330 MINUTE
    FROM freight_orders
    UNION ALL
    SELECT 'app_events', max(event_timestamp) + INTERVAL 330 MINUTE
    FROM app_events
    UNION ALL
    SELECT 'support_tickets', max(created_at) + INTERVAL 330 MINUTE
    FROM support_tickets
    UNION ALL
    SELECT 'move_leads', max(opp_created_ts)
    FROM move_leads
    UNION ALL
    SELECT 'move_orders', max(created_ts)
    FROM move_orders
    UNION ALL
    SELECT 'supervisor_actions', max(event_ts)
    FROM supervisor_actions
    UNION ALL
    SELECT 'heavy_demand', max(order_time)
    FROM heavy_demand
)
SELECT feed, report_day, latest_local, coalesce(latest_local >= report_day + TIME '23:00:00', false) AS fresh
FROM feeds, unnest([DATE '2026-07-30', DATE '2026-08-01']) d(report_day)
