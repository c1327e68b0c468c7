-- The headline figures of each row of the five dashboard reports.
SELECT
    'channel_profitability' AS report, channel AS label, NULL::VARCHAR AS device,
    total_spend, total_orders, total_revenue, total_margin, roas
FROM channel_profitability
UNION ALL
SELECT
    'weekly_kpis', week_label, NULL,
    total_spend, attributed_orders, attributed_revenue, attributed_margin, roas
FROM weekly_kpis
UNION ALL
SELECT 'campaign_funnel', campaign_id, NULL, total_spend, total_orders, total_revenue, NULL, roas
FROM campaign_funnel
UNION ALL
SELECT
    'new_vs_returning', user_type, NULL,
    NULL, order_count, total_revenue::DECIMAL(18, 2), NULL, NULL
FROM new_vs_returning
UNION ALL
SELECT 'device_channel_matrix', channel, device, NULL, order_count, total_revenue, NULL, NULL
FROM device_channel_matrix
