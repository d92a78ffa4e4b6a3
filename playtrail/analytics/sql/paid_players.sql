-- The campaign of each paid player.
SELECT user_id, game, first(campaign_name ORDER BY cohort NULLS LAST, campaign_name) AS campaign_name
FROM acquisition_labels
WHERE campaign_name IS NOT NULL AND user_id IS NOT NULL AND game IS NOT NULL
GROUP BY ALL
