-- The first five rows of the session fact in export order.
SELECT
    row_number() OVER (ORDER BY line_no, order_id)::INT AS place,
    session_id,
    f.user_id,
    f.session_ts,
    f.channel,
    order_id,
    gross_amount,
    true_margin,
    is_new_user
FROM fact_sessions f
JOIN clean_sessions USING (session_id)
QUALIFY place <= 5
