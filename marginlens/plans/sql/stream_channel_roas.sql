-- Each channel-day's spend, sales and returns.
SELECT
    date, channel, total_spend, attributed_orders, attributed_revenue, attributed_margin, roas,
    if(total_spend > 0, attributed_margin::DOUBLE / total_spend, NULL) AS margin_roas
FROM fact_channel_daily_declared_promo
