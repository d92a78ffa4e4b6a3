WITH ${marts},
dated AS (
    SELECT
        *, timezone('UTC', acquisition_time)::DATE AS own_day, acquisition_date - own_day BETWEEN 0 AND 30 AS is_plausible,
        if(is_plausible, own_day, acquisition_date) AS day, if(is_plausible, acquisition_time, NULL) AS time
    FROM sessions
    WHERE first_user_id IS NOT NULL AND first_game IS NOT NULL
),
closing AS (
    SELECT
        first_user_id AS user_id, first_game AS game, day AS valid_from,
        last_value(first_country_code IGNORE NULLS) OVER so_far AS country_code,
        last_value(first_channel IGNORE NULLS) OVER so_far AS channel,
        last_value(first_app_version IGNORE NULLS) OVER so_far AS app_version
    FROM dated
    WINDOW so_far AS (PARTITION BY first_user_id, first_game ORDER BY day, time NULLS FIRST, play_session_id)
    QUALIFY day IS DISTINCT FROM lead(day) OVER so_far
),
changes AS (
    FROM (SELECT *, to_json([country_code, channel, app_version]) AS attributes FROM closing)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY user_id, game ORDER BY valid_from)
)
SELECT
    user_id, game, valid_from, lead(valid_from) OVER (PARTITION BY user_id, game ORDER BY valid_from) AS valid_until,
    country_code, channel, app_version
FROM changes
