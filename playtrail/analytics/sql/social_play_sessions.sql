WITH ${marts},
spans AS (
    FROM sessions JOIN (
        SELECT play_session_id, min(epoch_us(time)) AS first_at, max(epoch_us(time)) + 1800000000 AS last_at
        FROM play_rows
        GROUP BY ALL
    ) USING (play_session_id)
)
SELECT
    i.*, count(play_session_id) OVER instance AS candidates, play_session_id, first_channel, first_entry_point,
    epoch_us(time) - first_at AS micros_to_join
FROM all_instances i
LEFT JOIN spans ON first_user_id = user_id AND first_game = game AND epoch_us(time) BETWEEN first_at AND last_at
WINDOW instance AS (PARTITION BY time, user_id, game, country_code, social_session_id)
QUALIFY row_number() OVER (instance ORDER BY first_at DESC, play_session_id) = 1
