WITH marked AS (
    SELECT
        *,
        epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY global_user_id, game ORDER BY time)) > 1800e6 AS opens
    FROM (${play_events_staged})
    WHERE global_user_id IS NOT NULL AND game IS NOT NULL AND time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY global_user_id, game ORDER BY time) AS number FROM marked
)
SELECT
    global_user_id, game, min(time) AS start_time, max(time) AS end_time, count(DISTINCT (time, event)) AS events,
    count(DISTINCT play_session_id) AS reported_sessions, bool_or(play_session_id IS NULL) AS lacks_session_id
FROM numbered
GROUP BY global_user_id, game, number
