-- The period and missing days of each dated input and of the spend model's splits.
SELECT
    dataset,
    count(d.dataset) AS row_count,
    count(d.dataset) - count(day) AS undated_rows,
    min(day) AS first_date,
    max(day) AS last_date,
    count(DISTINCT day) AS days_present,
    coalesce(last_date - first_date + 1 - days_present, 0) AS days_missing
FROM (VALUES ('sessions'), ('orders'), ('ad_spend'), ('regression'), ('train'), ('test'))
    AS datasets (dataset)
LEFT JOIN (
    SELECT 'sessions' AS dataset, session_ts::DATE AS day FROM clean_sessions
    UNION ALL
    SELECT 'orders', order_ts::DATE FROM clean_orders
    UNION ALL
    SELECT 'ad_spend', date FROM clean_ad_spend
    UNION ALL
    SELECT unnest(['regression', split]), date FROM regression_frame
) d USING (dataset)
GROUP BY dataset
