-- Repeated rows in the raw inputs, and the rows that cleaning keeps.
SELECT
    table_name,
    raw_rows,
    raw_rows - distinct_rows AS full_repeats,
    raw_rows - kept_rows AS removed_rows,
    kept_rows
FROM (
    SELECT 'web_sessions', count(*), count(DISTINCT t), count(DISTINCT session_id)
    FROM (SELECT * EXCLUDE (line_no, loaded_on) FROM web_sessions) t
    UNION ALL
    SELECT 'shop_orders', count(*), count(DISTINCT t), count(DISTINCT order_id)
    FROM (SELECT * EXCLUDE (line_no, loaded_on) FROM shop_orders) t
    UNION ALL
    SELECT 'order_items', count(*), count(DISTINCT t), count(*) FROM order_items t
    UNION ALL
    SELECT 'campaigns', count(*), count(DISTINCT t), count(*) FROM campaigns t
    UNION ALL
    SELECT 'ad_spend', count(*), count(DISTINCT t), count(DISTINCT t) FROM ad_spend t
) AS counts (table_name, raw_rows, distinct_rows, kept_rows)
