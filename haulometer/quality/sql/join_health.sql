-- How many rows the main joins would lose or multiply.
-- What join_health returns with its defaults, stated for DuckDB.
WITH left_rows(link, has_key, matches) AS (
    SELECT 'order_leads', sr_id IS NOT NULL, (SELECT count(*) FROM move_leads r WHERE r.sr_id = l.sr_id)
    FROM move_orders l
    UNION ALL
    SELECT 'order_vendor', vendor_id IS NOT NULL, (SELECT count(*) FROM partners WHERE partner_id = vendor_id)
    FROM move_orders
    UNION ALL
    SELECT 'ticket_order', crn IS NOT NULL, (SELECT count(*) FROM move_orders r WHERE r.crn = l.crn)
    FROM support_tickets l
    UNION ALL
    SELECT 'order_links', true, (SELECT count(*) FROM batch_links r WHERE r.order_id = l.order_id)
    FROM freight_orders l
    UNION ALL
    SELECT
        'event_orders',
        customer_id IS NOT NULL,
        (SELECT count(*) FROM freight_orders r WHERE r.customer_id = l.customer_id)
    FROM app_events l
)
SELECT
    link,
    count(matches) AS left_rows,
    count(*) FILTER (NOT has_key) AS null_keys,
    count(*) FILTER (has_key AND matches = 0) AS orphans,
    count(*) FILTER (matches > 1) AS fanned_out,
    (coalesce(sum(matches), 0) + null_keys + orphans)::BIGINT AS joined_rows,
    coalesce(max(matches), 0) AS max_matches,
    100 * joined_rows / nullif(count(matches), 0) - 100 AS inflation_pct
FROM unnest(['order_leads', 'order_vendor', 'ticket_order', 'order_links', 'event_orders']) l(link)
LEFT JOIN left_rows USING (link)
GROUP BY link
