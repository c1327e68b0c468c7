-- Orders by what became of them in attribution.
SELECT
    outcome,
    count(*) AS order_count,
    coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(true_margin), 0)::DECIMAL(18, 2) AS total_margin
FROM traced_orders
GROUP BY outcome
