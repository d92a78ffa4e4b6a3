-- The relation interactions, paired with every paid label of the session's creator in that country.
SELECT i.*, l.campaign_name, l.adset_id, l.ad_id, l.ad_name, l.game AS advertised_game
FROM interactions i JOIN acquisition_labels l ON l.user_id = i.session_creator AND l.country_code = i.country_code
WHERE l.campaign_name IS NOT NULL
