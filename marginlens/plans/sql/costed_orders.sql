-- Clean orders with their product cost and both margins.
SELECT
    * EXCLUDE (line_no, net_gt_gross_flag),
    (gross_amount - total_product_cost)::DECIMAL(18, 2) AS true_margin,
    (net_amount - total_product_cost)::DECIMAL(18, 2) AS contribution_margin,
    net_gt_gross_flag
FROM clean_orders
LEFT JOIN (
    SELECT order_id, coalesce(sum(product_cost), 0)::DECIMAL(18, 2) AS total_product_cost
    FROM costed_order_lines
    GROUP BY order_id
) USING (order_id)
