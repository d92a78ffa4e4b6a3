WITH entries AS (
    SELECT DISTINCT play_session_id, time, event
    FROM (${play_events_staged})
    WHERE play_session_id IS NOT NULL AND time IS NOT NULL AND event IS NOT NULL
)
SELECT
    event, next_event, count(*) AS transitions, count(DISTINCT play_session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY event) AS share
FROM (SELECT *, lead(event) OVER (PARTITION BY play_session_id ORDER BY time, event) AS next_event FROM entries)
GROUP BY event, next_event
