-- Sales by the buyer's city tier.
SELECT
    city_tier,
    count(*) AS order_count,
    coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(true_margin), 0)::DECIMAL(18, 2) AS total_margin,
    sum(gross_amount)::DOUBLE / count(gross_amount) AS aov,
    round_even(
        (total_revenue * 100)::DOUBLE / nullif(sum(sum(gross_amount)) OVER (), 0) * 10, 0
    ) / 10 AS revenue_share_pct,
    round_even((total_margin * 100)::DOUBLE / nullif(total_revenue, 0) * 10, 0) / 10 AS margin_pct
FROM costed_orders
JOIN shop_users USING (user_id)
WHERE city_tier IS NOT NULL
GROUP BY city_tier
