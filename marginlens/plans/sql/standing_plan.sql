-- The default budget plan and its share limits.
SELECT
    channel,
    share::DOUBLE AS proposed_share_pct,
    haircut::DOUBLE AS haircut,
    lowest::DOUBLE AS min_share_pct,
    highest::DOUBLE AS max_share_pct
FROM (
    VALUES
        ('email', 20, 0.3, NULL, 25),
        ('organic', 8, 0.5, NULL, 10),
        ('paid_social', 20, 0, 20, NULL),
        ('referral', 12, 0, NULL, NULL),
        ('search', 40, 0, 35, NULL)
) AS entries (channel, share, haircut, lowest, highest)
