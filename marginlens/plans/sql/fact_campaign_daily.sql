-- Each spend row with the sessions of its campaign and date, and five ratios.
SELECT
    *,
    if(spend > 0, attributed_revenue::DOUBLE / spend, NULL) AS roas,
    if(clicks > 0, spend::DOUBLE / clicks, NULL) AS cpc,
    if(impressions > 0, clicks / impressions, NULL) AS ctr,
    attributed_orders / nullif(attributed_sessions, 0) AS cvr,
    spend::DOUBLE / nullif(attributed_orders, 0) AS cac_proxy
FROM (
    SELECT
        a.*,
        count(session_id) AS attributed_sessions,
        count(order_id) AS attributed_orders,
        coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS attributed_revenue,
        coalesce(sum(true_margin), 0)::DECIMAL(18, 2) AS attributed_margin
    FROM clean_ad_spend a
    LEFT JOIN fact_sessions f
        ON f.campaign_id = a.campaign_id AND f.session_date = a.date AND f.channel IS NOT NULL
    GROUP BY ALL
)
