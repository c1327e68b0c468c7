-- Null and unknown ids in each link between the raw inputs.
SELECT
    link,
    count(ids.link) AS row_count,
    count(ids.link) - count(id) AS null_rows,
    count(id) FILTER (NOT is_known) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT is_known) AS orphan_ids
FROM (
    SELECT unnest([
        'web_sessions.user_id', 'web_sessions.campaign_id', 'shop_orders.session_id',
        'shop_orders.user_id', 'order_items.order_id', 'order_items.product_id',
        'ad_spend.campaign_id'
    ]) AS link
)
LEFT JOIN (
    SELECT 'web_sessions.user_id', user_id, user_id IN (SELECT user_id FROM shop_users)
    FROM web_sessions
    UNION ALL
    SELECT 'web_sessions.campaign_id', campaign_id,
        campaign_id IN (SELECT campaign_id FROM campaigns)
    FROM web_sessions
    UNION ALL
    SELECT 'shop_orders.session_id', session_id, session_id IN (SELECT session_id FROM web_sessions)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_orders.user_id', user_id, user_id IN (SELECT user_id FROM shop_users)
    FROM shop_orders
    UNION ALL
    SELECT 'order_items.order_id', order_id, order_id IN (SELECT order_id FROM shop_orders)
    FROM order_items
    UNION ALL
    SELECT 'order_items.product_id', product_id, product_id IN (SELECT product_id FROM products)
    FROM order_items
    UNION ALL
    SELECT 'ad_spend.campaign_id', campaign_id, campaign_id IN (SELECT campaign_id FROM campaigns)
    FROM ad_spend
) AS ids (link, id, is_known) USING (link)
GROUP BY link
