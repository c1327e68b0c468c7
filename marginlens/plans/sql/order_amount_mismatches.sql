-- The orders whose amounts disagree.
SELECT * FROM order_amount_gaps WHERE net_gap <> 0 OR line_gap <> 0
