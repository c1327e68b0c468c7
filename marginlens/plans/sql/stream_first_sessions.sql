-- Each user's first dated session.
SELECT
    user_id,
    session_ts AS first_ts,
    session_id AS first_session_id,
    channel AS first_channel,
    campaign_id AS first_campaign_id,
    count(*) OVER (PARTITION BY user_id) AS session_count
FROM clean_sessions
WHERE session_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_ts, line_no) = 1
