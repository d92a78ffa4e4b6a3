-- User properties of the relation sessions.
SELECT
    first_user_id AS user_id, first_game AS game, acquisition_date, acquisition_time,
    play_session_id AS first_play_session_id, first_country_code, first_channel, first_app_version, first_entry_point,
    count(*) OVER player AS sessions,
    max(acquisition_date) OVER player AS last_session_date,
    min(acquisition_date) FILTER (first_purchase_time IS NOT NULL) OVER player AS first_purchase_date
FROM sessions
WHERE first_user_id IS NOT NULL AND first_game IS NOT NULL
WINDOW player AS (PARTITION BY first_user_id, first_game)
QUALIFY row_number() OVER (player ORDER BY acquisition_date, acquisition_time NULLS FIRST, play_session_id) = 1
