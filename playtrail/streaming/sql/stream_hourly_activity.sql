SELECT
    time_bucket(INTERVAL 1 HOUR, time) AS hour_start, game,
    count(DISTINCT play_session_id) AS sessions, count(DISTINCT user_id) AS users,
    count(DISTINCT (play_session_id, user_id, time)) FILTER (event = 'iap_request_payment_success') AS purchases
FROM (${play_events_staged})
WHERE time IS NOT NULL
GROUP BY ALL
