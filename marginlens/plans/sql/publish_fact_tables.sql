-- Monthly control totals of the three facts.
SELECT
    fact,
    date_trunc('month', day)::DATE AS month_start,
    count(*) AS row_count,
    sum(order_count)::BIGINT AS total_orders,
    sum(revenue)::DECIMAL(18, 2) AS total_revenue,
    sum(margin)::DECIMAL(18, 2) AS total_margin,
    sum(spend)::DECIMAL(18, 2) AS total_spend
FROM (
    SELECT 'fact_sessions', session_date, purchase_flag, gross_amount, true_margin, NULL
    FROM fact_sessions
    UNION ALL
    SELECT 'fact_campaign_daily', date, attributed_orders, attributed_revenue, attributed_margin,
        coalesce(spend, 0)
    FROM fact_campaign_daily
    UNION ALL
    SELECT 'fact_channel_daily', date, attributed_orders, attributed_revenue, attributed_margin,
        total_spend
    FROM fact_channel_daily
) AS facts (fact, day, order_count, revenue, margin, spend)
GROUP BY ALL
