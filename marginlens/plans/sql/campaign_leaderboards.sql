-- The campaigns with the most spend, the most revenue and the worst return.
SELECT board, place::INT AS place, campaign_id, channel, total_spend, total_revenue, roas
FROM (
    SELECT 'top_spend' AS board,
        row_number() OVER (ORDER BY total_spend DESC, campaign_id) AS place, *
    FROM campaign_funnel
    QUALIFY place <= 10
    UNION ALL
    SELECT 'top_revenue', row_number() OVER (ORDER BY total_revenue DESC, campaign_id) AS place, *
    FROM campaign_funnel
    QUALIFY place <= 5
    UNION ALL
    SELECT 'worst_roas', row_number() OVER (ORDER BY roas NULLS LAST, campaign_id) AS place, *
    FROM campaign_funnel
    QUALIFY place <= 10
)
