-- Totals and ratios per campaign.
SELECT
    campaign_id,
    first(channel ORDER BY date) FILTER (channel IS NOT NULL) AS channel,
    coalesce(sum(spend), 0)::DECIMAL(18, 2) AS total_spend,
    coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
    sum(attributed_sessions)::BIGINT AS total_sessions,
    sum(attributed_orders)::BIGINT AS total_orders,
    sum(attributed_revenue)::DECIMAL(18, 2) AS total_revenue,
    total_revenue::DOUBLE / nullif(total_spend, 0) AS roas,
    total_spend::DOUBLE / nullif(total_clicks, 0) AS cpc,
    total_orders / nullif(total_sessions, 0) AS cvr,
    total_revenue::DOUBLE / nullif(total_orders, 0) AS aov
FROM fact_campaign_daily
GROUP BY campaign_id
