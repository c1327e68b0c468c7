-- Campaigns above the third quartile of spend that return less than they cost.
SELECT
    campaign_id,
    channel,
    total_spend,
    total_revenue,
    roas,
    cvr,
    cpc,
    total_spend::DOUBLE / nullif(total_orders, 0) AS cac_proxy,
    round_even((total_spend * 100)::DOUBLE / nullif(sum(total_spend) OVER (), 0) * 100, 0) / 100
        AS spend_share_pct,
    round_even((total_revenue * 100)::DOUBLE / nullif(sum(total_revenue) OVER (), 0) * 100, 0) / 100
        AS revenue_share_pct
FROM campaign_funnel
QUALIFY total_spend * 100 > quantile_cont((total_spend * 100)::DOUBLE, 0.75) OVER () AND roas < 1
