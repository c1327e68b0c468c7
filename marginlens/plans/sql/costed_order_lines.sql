-- Every order line with its cost and revenue.
SELECT
    order_id,
    product_id,
    quantity,
    unit_price,
    cost,
    category,
    (quantity * cost)::DECIMAL(18, 2) AS product_cost,
    (quantity * unit_price)::DECIMAL(18, 2) AS product_revenue
FROM order_items
LEFT JOIN products USING (product_id)
