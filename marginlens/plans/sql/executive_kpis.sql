-- The first quarter of 2026 in total, per channel and per campaign.
SELECT
    CASE grouping(channel, campaign_id)
        WHEN 3 THEN 'total' WHEN 1 THEN 'channel' ELSE 'campaign'
    END AS grain,
    coalesce(channel, campaign_id, 'all') AS label,
    coalesce(sum(spend), 0)::DECIMAL(18, 2) AS total_spend,
    coalesce(sum(attributed_sessions), 0)::BIGINT AS total_sessions,
    coalesce(sum(attributed_orders), 0)::BIGINT AS total_orders,
    coalesce(sum(attributed_revenue), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(attributed_margin), 0)::DECIMAL(18, 2) AS total_margin,
    total_revenue::DOUBLE / nullif(total_spend, 0) AS roas,
    total_margin::DOUBLE / nullif(total_spend, 0) AS margin_roas,
    total_spend::DOUBLE / nullif(total_orders, 0) AS cac_proxy,
    total_orders / nullif(total_sessions, 0) AS cvr,
    total_revenue::DOUBLE / nullif(total_orders, 0) AS aov
FROM fact_campaign_daily
WHERE channel IS NOT NULL AND date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY GROUPING SETS ((), (channel), (campaign_id))
