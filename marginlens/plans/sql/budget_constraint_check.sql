-- Where the default plan breaks its share limits or spend bounds.
SELECT
    channel,
    proposed_share_pct,
    min_share_pct,
    max_share_pct,
    proposed_spend,
    min_spend,
    max_spend,
    if(proposed_share_pct < min_share_pct OR proposed_share_pct > max_share_pct, 1, 0)
        AS share_breach,
    if(proposed_spend < min_spend, 1, 0) AS below_min_spend,
    if(proposed_spend > max_spend, 1, 0) AS above_max_spend
FROM monthly_budget_plan
JOIN standing_plan USING (channel, proposed_share_pct)
