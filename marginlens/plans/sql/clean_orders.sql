-- The first delivery of each order.
SELECT
    order_id,
    line_no,
    session_id,
    coalesce(user_id, 'Unknown') AS user_id,
    order_ts,
    gross_amount,
    discount_amount,
    net_amount,
    if(net_amount > gross_amount, 1, 0) AS net_gt_gross_flag
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
