-- The return on all revenue and on last-touch revenue.
SELECT
    *,
    gross_revenue::DOUBLE / nullif(all_spend, 0) AS blended_roas,
    attributed_revenue::DOUBLE / nullif(channel_spend, 0) AS attributed_roas,
    (gross_revenue - attributed_revenue)::DECIMAL(18, 2) AS unattributed_gap
FROM (
    SELECT
        (SELECT coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) FROM clean_orders) AS gross_revenue,
        (SELECT coalesce(sum(spend), 0)::DECIMAL(18, 2) FROM clean_ad_spend) AS all_spend,
        coalesce(sum(attributed_revenue), 0)::DECIMAL(18, 2) AS attributed_revenue,
        coalesce(sum(spend), 0)::DECIMAL(18, 2) AS channel_spend
    FROM channel_mix
)
