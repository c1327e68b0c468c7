-- The plan's revenue when one channel's conversion falls, or its click price rises, by a tenth.
SELECT
    channel,
    shock,
    cvr_change,
    cpc_change,
    proj_revenue * ((1 + cvr_change) / (1 + cpc_change) - 1) AS revenue_change,
    (SELECT sum(proj_revenue) FROM monthly_budget_plan) + revenue_change AS plan_revenue
FROM (
    SELECT
        *,
        unnest(['cvr_down', 'cpc_up']) AS shock,
        unnest([-0.1, 0])::DOUBLE AS cvr_change,
        unnest([0, 0.1])::DOUBLE AS cpc_change
    FROM monthly_budget_plan
)
