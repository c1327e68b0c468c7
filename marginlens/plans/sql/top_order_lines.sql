-- The lines of the order with the highest margin after discounts.
SELECT *
FROM costed_order_lines
WHERE order_id IN (SELECT order_id FROM top_margin_orders WHERE place = 1)
