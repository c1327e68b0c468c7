-- The plan's base, best and worst cases against the usual month.
SELECT
    scenario,
    plan_revenue * factor AS revenue,
    plan_margin * factor AS margin,
    revenue - usual_revenue AS revenue_change,
    revenue_change * 100 / nullif(usual_revenue, 0) AS revenue_change_pct,
    (margin - usual_margin) * 100 / nullif(usual_margin, 0) AS margin_change_pct
FROM (
    SELECT
        *,
        unnest(['base', 'best', 'worst']) AS scenario,
        unnest([1, 1.2, 0.8])::DOUBLE AS factor,
        (SELECT coalesce(sum(proj_revenue), 0) FROM monthly_budget_plan) AS plan_revenue,
        (SELECT coalesce(sum(proposed_spend * margin_roas * 0.75), 0) FROM monthly_budget_plan)
            AS plan_margin
    FROM usual_month
)
UNION ALL
SELECT 'baseline', usual_revenue, usual_margin, NULL, NULL, NULL FROM usual_month
