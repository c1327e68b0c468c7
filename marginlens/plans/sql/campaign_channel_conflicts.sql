-- Campaign-days with sessions under another channel than their spend.
SELECT
    date,
    campaign_id,
    spend_channel,
    spend,
    sum(sessions)::BIGINT AS session_count,
    (sum(sessions) FILTER (channel <> spend_channel))::BIGINT AS conflicting_sessions,
    count(*) AS channel_count,
    first(channel ORDER BY sessions DESC, channel) FILTER (channel <> spend_channel)
        AS top_other_channel
FROM (
    SELECT date, a.campaign_id, a.channel AS spend_channel, spend, s.channel, count(*) AS sessions
    FROM clean_ad_spend a
    JOIN clean_sessions s ON s.campaign_id = a.campaign_id AND s.session_ts::DATE = a.date
    WHERE s.channel IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING conflicting_sessions > 0
