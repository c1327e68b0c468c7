-- Sums per date and channel, with the promotion flag derived from revenue.
SELECT d.* REPLACE (derived_flag AS promo_flag)
FROM fact_channel_daily_declared_promo d
JOIN promo_days p ON p.date = d.date
