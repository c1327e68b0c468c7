-- The wasteful campaigns' part of all spend and revenue.
SELECT
    count(*) AS campaign_count,
    count(w.campaign_id) AS wasteful_count,
    coalesce(sum(c.total_spend), 0)::DECIMAL(18, 2) AS all_spend,
    coalesce(sum(w.total_spend), 0)::DECIMAL(18, 2) AS wasted_spend,
    wasted_spend::DOUBLE / nullif(all_spend, 0) AS spend_share,
    coalesce(sum(w.total_revenue), 0)::DOUBLE / nullif(sum(c.total_revenue), 0) AS revenue_share
FROM campaign_funnel c
LEFT JOIN wasteful_campaigns w ON w.campaign_id = c.campaign_id
