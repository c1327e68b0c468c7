-- The disagreements of all orders in one row.
SELECT
    count(*) AS order_count,
    count(*) FILTER (true_revenue IS NULL) AS orders_without_lines,
    (SELECT count(*) FROM costed_order_lines WHERE cost IS NULL) AS lines_missing_cost,
    coalesce(sum(abs(net_gap)), 0)::DECIMAL(18, 2) AS net_amount_gap,
    coalesce(sum(abs(line_gap)), 0)::DECIMAL(18, 2) AS line_revenue_gap,
    (
        SELECT coalesce(max(n), 0)
        FROM (SELECT count(session_id) AS n FROM clean_orders GROUP BY session_id)
    ) AS max_orders_per_session
FROM order_amount_gaps
