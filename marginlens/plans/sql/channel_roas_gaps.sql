-- Each channel against every channel with a lower return.
SELECT
    b.channel AS better_channel,
    w.channel AS worse_channel,
    b.roas AS better_roas,
    w.roas AS worse_roas,
    b.roas / nullif(w.roas, 0) AS roas_ratio,
    b.cvr / nullif(w.cvr, 0) AS cvr_ratio,
    b.spend::DOUBLE / nullif(w.spend, 0) AS spend_ratio
FROM channel_mix b
JOIN channel_mix w ON b.roas > w.roas
