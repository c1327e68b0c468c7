-- A 95% interval for each channel's margin ROAS.
SELECT
    channel,
    margin_roas,
    sqrt(coalesce(sum(true_margin::DOUBLE ** 2), 0)) / nullif(abs(total_spend), 0) AS std_error,
    margin_roas - std_error * 1.9599639845400536e0 AS ci_low,
    margin_roas + std_error * 1.9599639845400536e0 AS ci_high,
    CASE WHEN ci_low > 1 THEN 'profitable' WHEN ci_high < 1 THEN 'unprofitable' ELSE 'undecided' END
        AS verdict
FROM channel_profitability
LEFT JOIN traced_orders USING (channel)
GROUP BY channel, total_spend, margin_roas
