-- Revenue and margin per product category.
SELECT
    *,
    margin::DOUBLE / nullif(total_revenue, 0) AS margin_fraction,
    round_even((margin * 100)::DOUBLE / nullif(total_revenue, 0) * 10, 0) / 10 AS margin_pct,
    round_even((total_revenue * 100)::DOUBLE / nullif(sum(total_revenue) OVER (), 0) * 10, 0) / 10
        AS revenue_share_pct,
    row_number() OVER (ORDER BY total_revenue DESC, category)::INT AS revenue_place,
    row_number() OVER (ORDER BY margin_fraction DESC NULLS LAST, category)::INT AS margin_place
FROM (
    SELECT
        category,
        coalesce(sum(product_revenue), 0)::DECIMAL(18, 2) AS total_revenue,
        coalesce(sum(product_cost), 0)::DECIMAL(18, 2) AS total_cost,
        (total_revenue - total_cost)::DECIMAL(18, 2) AS margin,
        count(DISTINCT order_id) AS order_count
    FROM costed_order_lines
    WHERE category IS NOT NULL
    GROUP BY category
)
