-- Each week's revenue against the mean of the four weeks before.
SELECT
    week_start,
    total_revenue,
    prior_mean,
    (total_revenue::DOUBLE - prior_mean) * 100 / nullif(prior_mean, 0) AS change_pct,
    promo_day_count,
    row_number() OVER (ORDER BY change_pct DESC NULLS LAST, week_start)::INT AS place
FROM (
    SELECT
        week_start,
        sum(revenue)::DECIMAL(18, 2) AS total_revenue,
        (sum(sum(revenue)) OVER earlier)::DOUBLE / count(*) OVER earlier AS prior_mean,
        count(*) FILTER (promo_flag = 1) AS promo_day_count
    FROM (
        SELECT
            date_trunc('week', date)::DATE AS week_start,
            sum(attributed_revenue) AS revenue,
            max(promo_flag) AS promo_flag
        FROM fact_campaign_daily
        GROUP BY date
    )
    GROUP BY week_start
    WINDOW earlier AS (ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
