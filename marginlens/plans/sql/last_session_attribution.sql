-- Each order with its buyer's latest session at or before it.
SELECT
    order_id,
    o.session_id AS recorded_session_id,
    s.session_id AS last_session_id,
    s.session_ts AS last_session_ts,
    channel,
    campaign_id,
    gross_amount,
    if(o.session_id = s.session_id, 1, 0) AS same_session
FROM clean_orders o
LEFT JOIN clean_sessions s
    ON s.user_id = o.user_id AND s.user_id <> 'Unknown' AND s.session_ts <= o.order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.session_ts DESC, s.line_no DESC) = 1
