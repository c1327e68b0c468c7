-- How far each order's amounts are from each other and from its lines.
SELECT
    order_id,
    gross_amount,
    discount_amount,
    net_amount,
    true_revenue,
    (gross_amount - discount_amount - net_amount)::DECIMAL(18, 2) AS net_gap,
    (gross_amount - true_revenue)::DECIMAL(18, 2) AS line_gap
FROM clean_orders
LEFT JOIN (
    SELECT order_id, coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS true_revenue
    FROM order_items
    GROUP BY order_id
) USING (order_id)
