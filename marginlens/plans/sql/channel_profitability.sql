-- Totals and returns per channel.
SELECT
    *,
    total_revenue::DOUBLE / nullif(total_spend, 0) AS roas,
    total_margin::DOUBLE / nullif(total_spend, 0) AS margin_roas,
    total_spend::DOUBLE / nullif(total_orders, 0) AS cac_proxy,
    (total_spend * 100)::DOUBLE / nullif(sum(total_spend) OVER (), 0) AS spend_share_pct,
    (total_margin * 100)::DOUBLE / nullif(sum(total_margin) OVER (), 0) AS margin_share_pct,
    row_number() OVER (ORDER BY margin_roas DESC NULLS LAST, channel)::INT AS place
FROM (
    SELECT
        channel,
        coalesce(sum(spend), 0)::DECIMAL(18, 2) AS total_spend,
        sum(attributed_orders)::BIGINT AS total_orders,
        sum(attributed_revenue)::DECIMAL(18, 2) AS total_revenue,
        sum(attributed_margin)::DECIMAL(18, 2) AS total_margin
    FROM fact_campaign_daily
    WHERE channel IS NOT NULL
    GROUP BY channel
)
