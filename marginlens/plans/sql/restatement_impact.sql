-- Each channel's spend and margin ROAS as reported and as restated.
SELECT
    channel,
    coalesce(sum(spend) FILTER (NOT is_restated), 0)::DECIMAL(18, 2) AS reported_spend,
    coalesce(sum(margin) FILTER (NOT is_restated), 0)::DOUBLE / nullif(reported_spend, 0)
        AS reported_margin_roas,
    coalesce(sum(spend) FILTER (is_restated), 0)::DECIMAL(18, 2) AS restated_spend,
    coalesce(sum(margin) FILTER (is_restated), 0)::DOUBLE / nullif(restated_spend, 0)
        AS restated_margin_roas,
    ((restated_spend - reported_spend) * 100)::DOUBLE / nullif(reported_spend, 0)
        AS spend_change_pct
FROM (
    SELECT date, campaign_id, channel, spend, false AS is_restated FROM clean_ad_spend
    UNION ALL
    SELECT date, campaign_id, channel, spend, true FROM upsert_spend_restatements
)
LEFT JOIN (
    SELECT session_date AS date, campaign_id, sum(true_margin) AS margin
    FROM fact_sessions
    WHERE channel IS NOT NULL
    GROUP BY ALL
) USING (date, campaign_id)
WHERE channel IS NOT NULL
GROUP BY channel
