WITH marked AS (
    SELECT
        *,
        epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY game, social_session_id ORDER BY time)) > 1800e6 AS opens
    FROM (${participation_events})
    WHERE time IS NOT NULL AND game IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY game, social_session_id ORDER BY time) AS number FROM marked
)
SELECT game, social_session_id, min(time) AS start_time, max(time) AS end_time, count(DISTINCT user_id) AS users
FROM numbered
GROUP BY game, social_session_id, number
