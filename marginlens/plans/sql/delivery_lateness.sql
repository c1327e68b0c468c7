-- Dated deliveries by their days of delay, those that count apart from the repeats.
SELECT
    table_name,
    (loaded_on - ts::DATE)::INT AS days_late,
    count(*) FILTER (counts) AS row_count,
    count(*) FILTER (NOT counts) AS repeat_count,
    sum(row_count) OVER (PARTITION BY table_name ORDER BY days_late) * 100
        / nullif(sum(row_count) OVER (PARTITION BY table_name), 0) AS arrived_pct
FROM (
    SELECT
        'web_sessions' AS table_name,
        session_ts AS ts,
        loaded_on,
        line_no = min(line_no) OVER (PARTITION BY session_id) AS counts
    FROM web_sessions
    UNION ALL
    SELECT 'shop_orders', order_ts, loaded_on, line_no = min(line_no) OVER (PARTITION BY order_id)
    FROM shop_orders
)
WHERE ts IS NOT NULL
GROUP BY table_name, days_late
