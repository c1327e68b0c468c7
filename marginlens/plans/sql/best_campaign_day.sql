-- The campaign-day with the highest return.
SELECT
    date, campaign_id, channel, spend,
    attributed_sessions, attributed_orders, attributed_revenue, roas
FROM fact_campaign_daily
ORDER BY roas DESC NULLS LAST, date, campaign_id
LIMIT 1
