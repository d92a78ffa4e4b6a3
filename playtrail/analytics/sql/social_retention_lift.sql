WITH ${marts},
eligible AS (
    SELECT
        *,
        EXISTS (
            FROM all_instances i WHERE i.user_id = e.user_id AND i.game = e.game AND i.date = e.acquisition_date
        ) AS is_social
    FROM (${player_ages [1, 3, 7, 14]}) e
    WHERE first_channel = 'anonymous_channel'
)
SELECT
    game, age,
    count(*) FILTER (is_social) AS social_players, count(*) FILTER (is_social AND is_retained) AS social_retained,
    count(*) FILTER (NOT is_social) AS solo_players, count(*) FILTER (NOT is_social AND is_retained) AS solo_retained,
    CASE WHEN social_players > 0 AND solo_retained > 0
        THEN (social_retained / social_players) / (solo_retained / solo_players)
    END AS lift
FROM eligible
GROUP BY game, age
