-- Each order shared among its buyer's sessions of the last 30 days.
SELECT
    model,
    channel,
    sum(share) AS credited_orders,
    sum(share * coalesce(gross_amount, 0)) AS credited_revenue,
    sum(share * coalesce(true_margin, 0)) AS credited_margin
FROM (
    SELECT *, weight / sum(weight) OVER (PARTITION BY model, order_id) AS share
    FROM (
        SELECT
            order_id,
            gross_amount,
            true_margin,
            channel,
            unnest(['linear', 'time_decay']) AS model,
            unnest([1, pow(0.5, (epoch_us(order_ts) - epoch_us(session_ts)) / 86400e6 / 7)])
                AS weight
        FROM costed_orders
        JOIN clean_sessions USING (user_id)
        WHERE user_id <> 'Unknown'
            AND channel IS NOT NULL
            AND session_ts BETWEEN order_ts - INTERVAL 30 DAY AND order_ts
    )
)
GROUP BY model, channel
