WITH ${marts},
conflicts AS (
    SELECT
        user_id, country_code,
        count(DISTINCT [campaign_name, adset_id, ad_id, ad_name]) AS ads,
        count(DISTINCT campaign_name) AS campaigns, count(DISTINCT game) AS games,
        min(cohort) AS first_cohort, max(cohort) AS last_cohort
    FROM acquisition_labels
    WHERE campaign_name IS NOT NULL AND user_id IS NOT NULL AND country_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT count(DISTINCT [game, social_session_id])
        FROM creators c
        WHERE c.game IS NOT NULL AND c.user_id = l.user_id AND c.country_code = l.country_code
    ) AS created_sessions
FROM conflicts l
WHERE ads >= 2
