-- The five orders with the highest margin after discounts.
SELECT
    row_number() OVER (ORDER BY contribution_margin DESC NULLS LAST, order_id)::INT AS place,
    order_id, user_id, order_ts, gross_amount, net_amount, total_product_cost, contribution_margin
FROM costed_orders
QUALIFY place <= 5
