-- Discounts on each channel's credited orders, and margin ROAS before and after them.
SELECT
    channel,
    total_spend,
    total_revenue,
    coalesce(sum(discount_amount), 0)::DECIMAL(18, 2) AS total_discount,
    if(total_revenue > 0, total_discount::DOUBLE / total_revenue, 0) AS discount_rate,
    margin_roas,
    (total_margin - total_discount)::DOUBLE / nullif(total_spend, 0) AS net_margin_roas
FROM channel_profitability
LEFT JOIN traced_orders USING (channel)
GROUP BY channel, total_spend, total_revenue, total_margin, margin_roas
