-- Sums and ratios per Monday-to-Sunday week.
SELECT
    week_start,
    week_start || '/' || (week_start + 6) AS week_label,
    * EXCLUDE (week_start),
    attributed_revenue::DOUBLE / nullif(total_spend, 0) AS roas,
    attributed_margin::DOUBLE / nullif(total_spend, 0) AS margin_roas,
    attributed_orders / nullif(attributed_sessions, 0) AS conversion_rate,
    round_even(conversion_rate * 100 * 100, 0) / 100 AS conversion_rate_pct,
    round_even(total_clicks / nullif(total_impressions, 0) * 100 * 1000, 0) / 1000 AS ctr_pct,
    round_even(total_spend::DOUBLE / nullif(total_clicks, 0) * 100, 0) / 100 AS cpc,
    round_even(attributed_revenue::DOUBLE / nullif(attributed_orders, 0), 0) AS aov,
    round_even(attributed_revenue::DOUBLE / nullif(attributed_sessions, 0) * 100, 0) / 100
        AS revenue_per_session
FROM (
    SELECT
        date_trunc('week', date)::DATE AS week_start,
        coalesce(sum(spend), 0)::DECIMAL(18, 2) AS total_spend,
        coalesce(sum(impressions), 0)::BIGINT AS total_impressions,
        coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
        sum(attributed_sessions)::BIGINT AS attributed_sessions,
        sum(attributed_orders)::BIGINT AS attributed_orders,
        sum(attributed_revenue)::DECIMAL(18, 2) AS attributed_revenue,
        sum(attributed_margin)::DECIMAL(18, 2) AS attributed_margin
    FROM fact_campaign_daily
    GROUP BY ALL
)
