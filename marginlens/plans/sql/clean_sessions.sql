-- The first delivery of each session.
SELECT
    session_id,
    line_no,
    coalesce(user_id, 'Unknown') AS user_id,
    session_ts,
    regexp_replace(lower(coalesce(device, 'unknown')), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        AS device,
    regexp_replace(lower(channel), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS channel,
    campaign_id
FROM web_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY line_no) = 1
