SELECT
    window_start, game, social_session_id,
    count(DISTINCT user_id) AS users, count(DISTINCT (user_id, time, event)) AS events
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (${participation_events})
    WHERE time IS NOT NULL AND game IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY ALL
HAVING users >= 3
