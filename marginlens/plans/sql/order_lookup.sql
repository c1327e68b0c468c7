-- One order's header beside each of its lines.
SELECT
    order_id, session_id, user_id, order_ts, gross_amount, net_amount,
    product_id, quantity, unit_price, category, product_cost
FROM clean_orders
LEFT JOIN costed_order_lines USING (order_id)
WHERE order_id = 'O0000000042'
