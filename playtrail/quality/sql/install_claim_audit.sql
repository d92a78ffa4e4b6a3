WITH ${marts},
judged AS (
    SELECT
        campaign_name, game, user_id,
        CASE
            WHEN user_id ISNULL OR game ISNULL OR cohort ISNULL THEN 'incomplete'
            WHEN user_id NOT IN (SELECT user_id FROM players) THEN 'unknown_user'
            WHEN acquisition_date ISNULL THEN 'other_game'
            WHEN acquisition_date < cohort THEN 'already_playing'
            WHEN acquisition_date - cohort <= 1 THEN 'confirmed'
            ELSE 'seen_later'
        END AS verdict
    FROM (SELECT DISTINCT campaign_name, game, user_id, cohort FROM acquisition_labels WHERE campaign_name NOTNULL)
    LEFT JOIN players USING (user_id, game)
)
SELECT
    campaign_name, game, verdict, count(*) AS claims, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY campaign_name, game) AS share
FROM judged
GROUP BY campaign_name, game, verdict
