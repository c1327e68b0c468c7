-- Known buyers scored from 1 to 5 by how many others are strictly worse.
WITH purchases AS (
    SELECT * FROM costed_orders WHERE user_id <> 'Unknown' AND order_ts IS NOT NULL
),
buyers AS (
    SELECT
        user_id,
        count(*) AS order_count,
        coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS total_revenue,
        coalesce(sum(true_margin), 0)::DECIMAL(18, 2) AS total_margin,
        (max(max(order_ts::DATE)) OVER () - max(order_ts::DATE))::INT AS recency_days,
        count(*) OVER () AS n
    FROM purchases
    GROUP BY user_id
),
favourites AS (
    SELECT user_id, category AS top_category
    FROM purchases JOIN costed_order_lines USING (order_id)
    WHERE category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY coalesce(sum(product_revenue), 0) DESC, category
    ) = 1
)
SELECT
    user_id,
    segment,
    city_tier,
    order_count,
    total_revenue,
    total_margin,
    recency_days,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_margin) - 1) // n)::INT AS margin_score,
    top_category
FROM buyers
LEFT JOIN shop_users USING (user_id)
LEFT JOIN favourites USING (user_id)
