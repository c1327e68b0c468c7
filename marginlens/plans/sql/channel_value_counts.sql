-- Every stored spelling of a channel.
SELECT
    table_name,
    raw_channel,
    regexp_replace(lower(raw_channel), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS channel,
    count(*) AS row_count
FROM (
    SELECT 'web_sessions' AS table_name, channel AS raw_channel FROM web_sessions
    UNION ALL
    SELECT 'campaigns', channel FROM campaigns
    UNION ALL
    SELECT 'ad_spend', channel FROM ad_spend
)
GROUP BY table_name, raw_channel
