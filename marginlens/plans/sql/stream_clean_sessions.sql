-- Clean sessions with their number of deliveries.
SELECT *
FROM clean_sessions
JOIN (SELECT session_id, count(*) AS delivery_count FROM web_sessions GROUP BY ALL)
    USING (session_id)
