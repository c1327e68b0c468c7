-- The spend report without exact copies.
SELECT * REPLACE (
    regexp_replace(lower(channel), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS channel
)
FROM (SELECT DISTINCT * FROM ad_spend)
