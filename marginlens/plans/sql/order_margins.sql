-- Costed orders, flagged above the third quartile plus three interquartile ranges.
SELECT
    *,
    if(true_margin * 100 > (
        SELECT 4 * quantile_cont(cents, 0.75) - 3 * quantile_cont(cents, 0.25)
        FROM (SELECT (true_margin * 100)::DOUBLE AS cents FROM costed_orders)
    ), 1, 0) AS margin_outlier_flag
FROM costed_orders
