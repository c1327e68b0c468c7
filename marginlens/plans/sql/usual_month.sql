-- Spend, revenue and margin of the average calendar month. Its spend is next month's budget.
SELECT spend / months AS budget, revenue / months AS usual_revenue, margin / months AS usual_margin
FROM (
    SELECT
        coalesce(sum(spend), 0)::DOUBLE AS spend,
        sum(attributed_revenue)::DOUBLE AS revenue,
        sum(attributed_margin)::DOUBLE AS margin,
        nullif(count(DISTINCT date_trunc('month', date)), 0) AS months
    FROM fact_campaign_daily
    WHERE channel IS NOT NULL
)
