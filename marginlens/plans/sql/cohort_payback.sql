-- Margin by months since the first visit, for the users that each channel won in each month.
WITH members AS (
    SELECT user_id, first_channel AS channel, date_trunc('month', first_ts)::DATE AS cohort_month
    FROM stream_first_sessions
    WHERE user_id <> 'Unknown' AND first_channel IS NOT NULL AND user_id NOT IN (
        SELECT user_id FROM shop_users
        WHERE signup_date < (SELECT min(session_ts)::DATE FROM clean_sessions)
    )
),
ages AS (
    SELECT
        channel,
        cohort_month,
        greatest(date_diff('month', cohort_month, order_ts::DATE), 0)::INT AS age_months,
        count(order_id) AS order_count,
        coalesce(sum(true_margin), 0)::DECIMAL(18, 2) AS margin
    FROM (
        SELECT * FROM members JOIN costed_orders USING (user_id) WHERE order_ts IS NOT NULL
        UNION ALL BY NAME
        SELECT * FROM members
    )
    GROUP BY ALL
)
SELECT
    channel,
    cohort_month,
    age_months,
    (
        SELECT count(*) FROM members m
        WHERE m.channel = a.channel AND m.cohort_month = a.cohort_month
    ) AS new_users,
    coalesce(sum(spend), 0)::DECIMAL(18, 2) AS cohort_spend,
    order_count,
    margin,
    (sum(margin) OVER (PARTITION BY channel, cohort_month ORDER BY age_months))::DECIMAL(18, 2)
        AS cumulative_margin,
    if(cohort_spend > 0, cumulative_margin::DOUBLE / cohort_spend, NULL) AS payback
FROM ages a
LEFT JOIN (
    SELECT channel, date_trunc('month', date)::DATE AS cohort_month, spend FROM clean_ad_spend
) USING (channel, cohort_month)
GROUP BY channel, cohort_month, age_months, order_count, margin
