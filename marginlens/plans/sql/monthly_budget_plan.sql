-- The budget spread over channels by the default plan.
SELECT
    channel,
    spend_share_pct AS current_share_pct,
    proposed_share_pct,
    spend_share_pct / 100 * budget AS current_spend,
    proposed_share_pct / 100 * budget AS proposed_spend,
    current_spend * 0.5 AS min_spend,
    current_spend * 3 AS max_spend,
    margin_roas,
    roas * (1 - haircut) AS assumed_roas,
    proposed_spend * assumed_roas AS proj_revenue
FROM (SELECT *, (SELECT budget FROM usual_month) AS budget FROM channel_profitability)
JOIN standing_plan USING (channel)
