WITH ${marts},
judged AS (
    SELECT
        i.date, i.game, i.user_id,
        CASE
            WHEN i.game IS NULL OR i.country_code IS NULL THEN 'no_key'
            WHEN count(c.id) = 0 THEN 'other_country'
            WHEN bool_or(i.date <> c.date OR i.user_id <> c.user_id) THEN 'kept'
            WHEN bool_or(i.user_id = c.user_id) THEN 'creator_itself'
            ELSE 'unknown_user'
        END AS outcome
    FROM instances i LEFT JOIN creators c USING (social_session_id, game, country_code)
    GROUP BY i.date, i.time, i.user_id, i.game, i.country_code, i.social_session_id
)
SELECT date, game, outcome, count(*) AS instances, count(DISTINCT user_id) AS users
FROM judged
GROUP BY ALL
