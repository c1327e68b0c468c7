-- Each channel's shares of spend and revenue, return and conversion.
SELECT
    *,
    attributed_revenue::DOUBLE / nullif(spend, 0) AS roas,
    attributed_orders / nullif(attributed_sessions, 0) AS cvr,
    attributed_revenue::DOUBLE / nullif(attributed_sessions, 0) AS revenue_per_session,
    (spend * 100)::DOUBLE / nullif(sum(spend) OVER (), 0) AS spend_share_pct,
    (attributed_revenue * 100)::DOUBLE / nullif(sum(attributed_revenue) OVER (), 0)
        AS revenue_share_pct
FROM (
    SELECT
        channel,
        coalesce(sum(spend), 0)::DECIMAL(18, 2) AS spend,
        sum(attributed_sessions)::BIGINT AS attributed_sessions,
        sum(attributed_orders)::BIGINT AS attributed_orders,
        sum(attributed_revenue)::DECIMAL(18, 2) AS attributed_revenue
    FROM fact_campaign_daily
    WHERE channel IS NOT NULL
    GROUP BY channel
)
