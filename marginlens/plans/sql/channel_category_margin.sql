-- Revenue and margin per session channel and product category.
SELECT
    channel,
    category,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(product_revenue), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(product_cost), 0)::DECIMAL(18, 2) AS total_cost,
    (total_revenue - total_cost)::DECIMAL(18, 2) AS margin,
    (margin * 100)::DOUBLE / nullif(total_revenue, 0) AS margin_pct,
    (total_revenue * 100)::DOUBLE / nullif(sum(sum(product_revenue)) OVER (PARTITION BY channel), 0)
        AS channel_share_pct
FROM costed_order_lines
JOIN clean_orders USING (order_id)
JOIN clean_sessions USING (session_id)
WHERE channel IS NOT NULL AND category IS NOT NULL
GROUP BY channel, category
