-- Margin ROAS per channel with and without flagged orders.
SELECT
    channel,
    total_spend,
    total_margin,
    margin_roas,
    count(*) FILTER (margin_outlier_flag = 1) AS outlier_orders,
    count(*) FILTER (net_gt_gross_flag = 1) AS net_gt_gross_orders,
    coalesce(sum(true_margin) FILTER (margin_outlier_flag = 0), 0)::DOUBLE
        / nullif(total_spend, 0) AS margin_roas_no_outliers,
    coalesce(sum(true_margin) FILTER (margin_outlier_flag + net_gt_gross_flag = 0), 0)::DOUBLE
        / nullif(total_spend, 0) AS margin_roas_no_flags
FROM channel_profitability
LEFT JOIN traced_orders USING (channel)
GROUP BY channel, total_spend, total_margin, margin_roas
