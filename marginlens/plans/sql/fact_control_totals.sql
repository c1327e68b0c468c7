-- Total margin at each stage, and the flags raised.
SELECT
    (SELECT coalesce(sum(true_margin), 0)::DECIMAL(18, 2) FROM order_margins) AS order_margin,
    coalesce(sum(true_margin), 0)::DECIMAL(18, 2) AS session_margin,
    (SELECT coalesce(sum(attributed_margin), 0)::DECIMAL(18, 2) FROM fact_campaign_daily)
        AS campaign_margin,
    (SELECT coalesce(sum(attributed_margin), 0)::DECIMAL(18, 2) FROM fact_channel_daily)
        AS channel_margin,
    (SELECT count(*) FROM order_margins WHERE net_gt_gross_flag = 1) AS net_gt_gross_orders,
    (SELECT count(*) FROM order_margins WHERE margin_outlier_flag = 1) AS outlier_orders,
    count(*) FILTER (purchase_flag = 1) AS purchase_rows,
    count(*) FILTER (is_new_user = 1) AS new_user_rows,
    count(*) FILTER (is_new_user = 0) AS returning_rows,
    (SELECT count(DISTINCT date) FROM fact_channel_daily WHERE promo_flag = 1) AS promo_day_count
FROM fact_sessions
