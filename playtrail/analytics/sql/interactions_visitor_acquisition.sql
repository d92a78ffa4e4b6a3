WITH ${marts}
SELECT
    * REPLACE (
        (
            SELECT min(p.acquisition_date)
            FROM properties p
            WHERE p.first_channel = 'anonymous_channel' AND p.first_user_id = i.user_id AND p.first_game = i.game
        ) AS acquisition_date
    ),
    i.acquisition_date AS creator_acquisition_date
FROM interactions i
