-- Each session with its orders, its user's profile and whether it is the user's first.
SELECT
    session_id,
    s.user_id,
    session_ts,
    device,
    channel,
    campaign_id,
    order_id,
    coalesce(o.gross_amount, 0) AS gross_amount,
    coalesce(o.discount_amount, 0) AS discount_amount,
    coalesce(o.net_amount, 0) AS net_amount,
    coalesce(o.true_margin, 0) AS true_margin,
    if(order_id IS NOT NULL, 1, 0) AS purchase_flag,
    signup_date,
    city_tier,
    segment,
    preferred_device,
    if(session_ts = min(session_ts) OVER (PARTITION BY s.user_id), 1, 0) AS is_new_user,
    session_ts::DATE AS session_date,
    if(o.gross_amount > 0, coalesce(o.discount_amount, 0)::DOUBLE / o.gross_amount, 0)
        AS discount_rate
FROM clean_sessions s
LEFT JOIN costed_orders o USING (session_id)
LEFT JOIN shop_users u ON u.user_id = s.user_id
