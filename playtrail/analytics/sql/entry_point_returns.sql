WITH ${marts},
reported AS (
    SELECT
        *,
        CASE
            WHEN entry_point_local_notification_open = 1 THEN 'local_notification'
            WHEN first_entry_point <> '' THEN lower(first_entry_point)
            ELSE 'unknown'
        END AS source,
        EXISTS (
            FROM sessions later
            WHERE later.first_user_id = s.first_user_id AND later.first_game = s.first_game
                AND later.acquisition_date - s.acquisition_date BETWEEN 1 AND 7
        ) AS is_followed
    FROM sessions s
    WHERE first_user_id IS NOT NULL AND first_game IS NOT NULL AND acquisition_date + 7 <= (FROM last_day)
)
SELECT
    first_game, source, count(*) AS sessions, count(DISTINCT first_user_id) AS players,
    count(game_play_start_timestamp) AS played, count(first_purchase_time) AS purchased,
    count(*) FILTER (is_followed) AS followed
FROM reported
GROUP BY ALL
