-- Per campaign-day, the newest restatement or else the reported row, unless it is withdrawn.
SELECT
    date,
    campaign_id,
    regexp_replace(lower(channel), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS channel,
    spend,
    impressions,
    clicks,
    promo_flag,
    change_no
FROM (SELECT * FROM ad_spend UNION ALL BY NAME SELECT * FROM spend_restatements)
QUALIFY row_number() OVER (PARTITION BY date, campaign_id ORDER BY change_no DESC NULLS LAST) = 1
    AND is_void IS NOT TRUE
