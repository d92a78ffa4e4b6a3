WITH ${marts}
SELECT
    acquisition_date, first_game, first_channel,
    count(*) AS sessions,
    count(entry_timestamp) AS entered,
    count(*) FILTER (entry_timestamp <= game_play_start_timestamp) AS played,
    count(*) FILTER (game_play_start_timestamp BETWEEN entry_timestamp AND first_purchase_time) AS purchased,
    purchased / count(*) AS purchase_rate
FROM sessions
GROUP BY acquisition_date, first_game, first_channel
