-- Orders per closing channel and channel that the user visited in the 30 days before.
SELECT
    assist_channel,
    closing_channel,
    count(*) AS assisted_orders,
    coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS assisted_revenue
FROM (
    SELECT DISTINCT
        order_id, gross_amount, a.channel AS assist_channel, c.channel AS closing_channel
    FROM clean_orders
    JOIN clean_sessions c USING (session_id)
    JOIN clean_sessions a
        ON a.user_id = c.user_id
        AND a.session_ts < c.session_ts
        AND a.session_ts >= c.session_ts - INTERVAL 30 DAY
    WHERE c.user_id <> 'Unknown' AND c.channel IS NOT NULL AND a.channel IS NOT NULL
)
GROUP BY assist_channel, closing_channel
