-- Each order with the channel it is credited to, or the reason why there is none.
SELECT
    o.*,
    CASE
        WHEN o.session_id IS NULL THEN 'no_session_id'
        WHEN s.session_id IS NULL THEN 'unknown_session'
        WHEN s.campaign_id IS NULL THEN 'no_campaign'
        WHEN s.channel IS NULL THEN 'no_session_channel'
        WHEN s.session_ts IS NULL THEN 'no_session_time'
        WHEN a.date IS NULL THEN 'no_spend_row'
        WHEN a.channel IS NULL THEN 'no_spend_channel'
        ELSE 'attributed'
    END AS outcome,
    if(outcome = 'attributed', a.channel, NULL) AS channel
FROM order_margins o
LEFT JOIN clean_sessions s ON s.session_id = o.session_id
LEFT JOIN clean_ad_spend a ON a.campaign_id = s.campaign_id AND a.date = s.session_ts::DATE
