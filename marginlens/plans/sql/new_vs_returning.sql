-- First visits against later ones.
SELECT
    user_type,
    count(session_id) AS session_count,
    count(order_id) AS order_count,
    round_even(order_count / nullif(session_count, 0) * 100 * 100, 0) / 100 AS cvr_pct,
    round_even(coalesce(sum(gross_amount), 0)::DOUBLE, 0) AS total_revenue,
    round_even(coalesce(sum(gross_amount), 0)::DOUBLE / greatest(order_count, 1), 0) AS aov,
    order_count * 100 / nullif(sum(count(order_id)) OVER (), 0) AS order_share_pct
FROM (VALUES (1, 'New Users'), (0, 'Returning Users')) AS kinds (is_new_user, user_type)
LEFT JOIN fact_sessions USING (is_new_user)
GROUP BY user_type
