-- Spend per user whose first session was on the channel.
SELECT
    *,
    total_spend::DOUBLE / new_users AS true_cac,
    row_number() OVER (ORDER BY true_cac NULLS LAST, channel)::INT AS place
FROM (SELECT channel, total_spend FROM channel_profitability)
LEFT JOIN (
    SELECT channel, count(DISTINCT user_id) AS new_users
    FROM fact_sessions
    WHERE is_new_user = 1
    GROUP BY channel
) USING (channel)
