-- City tier 3 against the others, in the four weeks from 2026-02-02 and the four before.
SELECT
    metric,
    coalesce(sum(amount) FILTER (treated AND NOT during), 0)::DOUBLE AS treated_before,
    coalesce(sum(amount) FILTER (treated AND during), 0)::DOUBLE AS treated_during,
    coalesce(sum(amount) FILTER (NOT treated AND NOT during), 0)::DOUBLE AS control_before,
    coalesce(sum(amount) FILTER (NOT treated AND during), 0)::DOUBLE AS control_during,
    treated_before * control_during / nullif(control_before, 0) AS expected_during,
    (treated_during - expected_during) * 100 / nullif(expected_during, 0) AS lift_pct
FROM (VALUES ('sessions'), ('orders'), ('revenue')) AS metrics (metric)
LEFT JOIN (
    SELECT metric, amount, city_tier = '3' AS treated, ts::DATE >= DATE '2026-02-02' AS during
    FROM (
        SELECT 'sessions' AS metric, user_id, session_ts AS ts, 1 AS amount FROM clean_sessions
        UNION ALL
        SELECT 'orders', user_id, order_ts, 1 FROM clean_orders
        UNION ALL
        SELECT 'revenue', user_id, order_ts, gross_amount FROM clean_orders
    )
    JOIN shop_users USING (user_id)
    WHERE ts::DATE BETWEEN DATE '2026-01-05' AND DATE '2026-03-01'
) USING (metric)
GROUP BY metric
