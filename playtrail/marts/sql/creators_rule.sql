-- Creators among the instances in the relation candidates, acquired as the relation properties says.
SELECT
    c.*,
    md5(concat(c.user_id, '-', c.game, '-', c.social_session_id)) AS id,
    (
        SELECT min(p.acquisition_date)
        FROM properties p
        WHERE p.first_channel = 'anonymous_channel' AND p.first_user_id = c.user_id AND p.first_game = c.game
    ) AS acquisition_date
FROM (FROM candidates QUALIFY time = min(time) OVER (PARTITION BY game, social_session_id)) c
