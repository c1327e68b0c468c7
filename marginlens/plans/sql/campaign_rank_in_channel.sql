-- Campaigns placed by return within their channel.
SELECT
    campaign_id,
    f.channel,
    campaign_name,
    campaign_type,
    total_spend,
    total_revenue,
    roas,
    row_number() OVER (peers ORDER BY roas DESC NULLS LAST, campaign_id)::INT AS place,
    (total_spend * 100)::DOUBLE / nullif(sum(total_spend) OVER peers, 0) AS spend_share_pct,
    (total_revenue * 100)::DOUBLE / nullif(sum(total_revenue) OVER peers, 0) AS revenue_share_pct
FROM campaign_funnel f
LEFT JOIN campaigns USING (campaign_id)
WHERE f.channel IS NOT NULL
WINDOW peers AS (PARTITION BY f.channel)
