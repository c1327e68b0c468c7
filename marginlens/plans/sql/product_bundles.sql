-- Pairs of products that share two or more orders of a channel.
WITH items AS (
    SELECT
        channel,
        order_id,
        product_id,
        sum(coalesce(product_revenue, 0)) AS revenue,
        sum(coalesce(product_revenue, 0) - coalesce(product_cost, 0)) AS margin,
        count(*) OVER (PARTITION BY channel, product_id) AS orders,
        count(DISTINCT order_id) OVER (PARTITION BY channel) AS all_orders
    FROM costed_order_lines
    JOIN clean_orders USING (order_id)
    JOIN clean_sessions USING (session_id)
    WHERE product_id IS NOT NULL AND quantity > 0 AND channel IS NOT NULL
    GROUP BY channel, order_id, product_id
)
SELECT
    a.channel,
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * a.all_orders / (a.orders * b.orders) AS lift,
    sum(a.revenue + b.revenue)::DOUBLE / count(*) AS bundle_revenue,
    sum(a.margin + b.margin)::DOUBLE / count(*) AS bundle_margin
FROM items a
JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.channel, a.product_id, b.product_id, a.orders, b.orders, a.all_orders
HAVING count(*) >= 2
