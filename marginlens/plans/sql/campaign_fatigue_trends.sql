-- Least-squares lines of click-through rate and click price per campaign.
SELECT
    campaign_id,
    count(*) AS day_count,
    min(date) AS first_date,
    regr_intercept(clicks / impressions, age) AS ctr_start,
    regr_slope(clicks / impressions, age) AS ctr_slope,
    regr_intercept(spend::DOUBLE / clicks, age) AS cpc_start,
    regr_slope(spend::DOUBLE / clicks, age) AS cpc_slope
FROM (
    SELECT *, date - min(date) OVER (PARTITION BY campaign_id) AS age
    FROM clean_ad_spend
    WHERE spend > 0 AND impressions > 0 AND clicks > 0
)
GROUP BY campaign_id
HAVING count(*) >= 2
