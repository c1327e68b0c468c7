-- Each channel's week against the calendar week before.
WITH weeks AS (
    SELECT
        channel,
        date_trunc('week', date)::DATE AS week_start,
        sum(attributed_sessions)::BIGINT AS total_sessions,
        sum(attributed_orders)::BIGINT AS total_orders,
        coalesce(sum(spend), 0)::DECIMAL(18, 2) AS total_spend,
        coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
        total_orders / nullif(total_sessions, 0) AS cvr,
        total_spend::DOUBLE / nullif(total_clicks, 0) AS cpc
    FROM fact_campaign_daily
    WHERE channel IS NOT NULL
    GROUP BY channel, week_start
)
SELECT
    w.*,
    w.total_sessions / nullif(p.total_sessions, 0) AS sessions_ratio,
    w.cvr / nullif(p.cvr, 0) AS cvr_ratio,
    w.cpc / nullif(p.cpc, 0) AS cpc_ratio
FROM weeks w
LEFT JOIN weeks p ON p.channel = w.channel AND p.week_start = w.week_start - 7
