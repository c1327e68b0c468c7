-- Each clean order with its session, if there is one.
SELECT
    order_id,
    o.session_id,
    order_ts,
    gross_amount,
    if(s.session_id IS NOT NULL, 1, 0) AS is_matched,
    session_ts,
    channel,
    campaign_id
FROM clean_orders o
LEFT JOIN clean_sessions s ON s.session_id = o.session_id
