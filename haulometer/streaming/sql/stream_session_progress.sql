-- Bring the table of sessions up to date and return it: distinct events, first and last time, steps reached.
-- What stream_session_progress returns with its defaults, stated for DuckDB.
SELECT
    app_session_id,
    count(DISTINCT event_id) AS events,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    bool_or(event_name = 'vehicles_loaded') AS viewed,
    bool_or(event_name = 'quote_viewed') AS quoted,
    bool_or(event_name = 'booknow_clicked') AS clicked,
    bool_or(event_name = 'order_placed') AS ordered
FROM app_events
WHERE app_session_id IS NOT NULL
GROUP BY 1
