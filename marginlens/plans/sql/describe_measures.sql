-- Summary statistics of the margins and of every campaign-day measure.
SELECT
    dataset,
    measure,
    count(x) AS value_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_dev,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (
    -- The outer joins give an empty table one row of nulls, so that its measures still appear.
    SELECT
        dataset,
        unnest(['true_margin', 'contribution_margin']) AS measure,
        unnest([true_margin::DOUBLE, contribution_margin]) AS x
    FROM (SELECT 'order_margins' AS dataset) LEFT JOIN costed_orders ON true
    UNION ALL
    SELECT dataset, 'true_margin', true_margin
    FROM (SELECT 'fact_sessions' AS dataset) LEFT JOIN fact_sessions ON true
    UNION ALL
    SELECT
        dataset,
        unnest([
            'spend', 'impressions', 'clicks', 'promo_flag',
            'attributed_sessions', 'attributed_orders', 'attributed_revenue', 'attributed_margin',
            'roas', 'cpc', 'ctr', 'cvr', 'cac_proxy'
        ]),
        unnest([
            spend::DOUBLE, impressions, clicks, promo_flag,
            attributed_sessions, attributed_orders, attributed_revenue, attributed_margin,
            roas, cpc, ctr, cvr, cac_proxy
        ])
    FROM (SELECT 'fact_campaign_daily' AS dataset) LEFT JOIN fact_campaign_daily ON true
)
GROUP BY dataset, measure
