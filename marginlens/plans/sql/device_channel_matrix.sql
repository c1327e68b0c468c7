-- Sessions and sales per device and channel.
SELECT
    device,
    channel,
    count(*) AS session_count,
    count(order_id) AS order_count,
    sum(gross_amount)::DECIMAL(18, 2) AS total_revenue,
    order_count / session_count AS cvr
FROM fact_sessions
WHERE channel IS NOT NULL
GROUP BY device, channel
