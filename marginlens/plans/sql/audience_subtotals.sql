-- The cube of channel, device, city tier and segment.
SELECT
    channel,
    device,
    city_tier,
    segment,
    count(*) AS session_count,
    count(DISTINCT nullif(user_id, 'Unknown')) AS user_count,
    count(order_id) AS order_count,
    sum(gross_amount)::DECIMAL(18, 2) AS total_revenue,
    sum(true_margin)::DECIMAL(18, 2) AS total_margin,
    order_count / session_count AS cvr,
    if(total_revenue > 0, sum(discount_amount)::DOUBLE / total_revenue, 0) AS discount_rate
FROM (
    SELECT * REPLACE (
        coalesce(channel, 'unknown') AS channel,
        coalesce(city_tier, 'unknown') AS city_tier,
        coalesce(segment, 'unknown') AS segment
    )
    FROM fact_sessions
)
GROUP BY CUBE (channel, device, city_tier, segment)
HAVING count(*) > 0
