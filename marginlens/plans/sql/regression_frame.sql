-- The spend model's daily table.
SELECT
    date,
    coalesce(sum(spend) FILTER (channel = 'email'), 0)::DECIMAL(18, 2) AS spend_email,
    coalesce(sum(spend) FILTER (channel = 'organic'), 0)::DECIMAL(18, 2) AS spend_organic,
    coalesce(sum(spend) FILTER (channel = 'paid_social'), 0)::DECIMAL(18, 2) AS spend_paid_social,
    coalesce(sum(spend) FILTER (channel = 'referral'), 0)::DECIMAL(18, 2) AS spend_referral,
    coalesce(sum(spend) FILTER (channel = 'search'), 0)::DECIMAL(18, 2) AS spend_search,
    coalesce(max(promo_flag), 0) AS promo_flag,
    (isodow(date) - 1)::INT AS day_of_week,
    (date - min(date) OVER ())::INT AS trend,
    coalesce(any_value(revenue), 0)::DECIMAL(18, 2) AS daily_revenue,
    if(row_number() OVER (ORDER BY date) <= count(*) OVER () * 8 // 10, 'train', 'test') AS split
FROM clean_ad_spend
LEFT JOIN (
    SELECT order_ts::DATE AS date, sum(gross_amount) AS revenue FROM clean_orders GROUP BY ALL
) USING (date)
GROUP BY date
HAVING count(channel) > 0
