-- Sums per date and channel, with the promotion flag of the spend report.
SELECT
    date,
    channel,
    coalesce(sum(spend), 0)::DECIMAL(18, 2) AS total_spend,
    coalesce(sum(impressions), 0)::BIGINT AS total_impressions,
    coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
    sum(attributed_orders)::BIGINT AS attributed_orders,
    sum(attributed_revenue)::DECIMAL(18, 2) AS attributed_revenue,
    sum(attributed_margin)::DECIMAL(18, 2) AS attributed_margin,
    (isodow(date) - 1)::INT AS day_of_week,
    ((date - min(date) OVER ()) // 7)::INT AS week_index,
    max(promo_flag) AS promo_flag,
    if(sum(spend) > 0, sum(attributed_revenue)::DOUBLE / sum(spend), NULL) AS roas
FROM fact_campaign_daily
WHERE channel IS NOT NULL
GROUP BY date, channel
