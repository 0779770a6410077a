-- How many leads ask to be called back.
-- What callback_rate returns with its defaults, stated for DuckDB.
SELECT
    date_trunc('month', opp_created_ts)::DATE AS month,
    count(*) AS leads,
    count(*) FILTER (opportunity_latest_score = 999) AS callbacks,
    round(100 * callbacks / leads + 1e-9, 2) AS callback_pct
FROM move_leads
WHERE shifting_type = 'intra_city'
GROUP BY 1
