WITH ${marts},
first_deliveries AS (
    SELECT user_id, game, event, timezone('UTC', time)::DATE AS own_day, min(date) AS arrival
    FROM play_rows SEMI JOIN activity USING (user_id, game, date)
    GROUP BY user_id, game, play_session_id, time, event
),
days AS (
    SELECT
        user_id, game, if(arrival - own_day BETWEEN 0 AND 30, own_day, arrival) AS date, list(DISTINCT event) AS events
    FROM first_deliveries
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        (SELECT max(date) FROM days WHERE user_id = d.user_id AND game = d.game AND date < d.date) AS prior,
        (SELECT min(date) FROM days WHERE user_id = d.user_id AND game = d.game AND date > d.date) AS later,
        EXISTS (FROM (${guest_visits}) WHERE user_id = d.user_id AND game = d.game AND date = d.date) AS has_visited
    FROM days d
)
SELECT
    game,
    date_trunc('week', date)::DATE AS week_start,
    CASE
        WHEN has_visited THEN 'social'
        WHEN list_contains(events, 'local_notification_open') THEN 'notification'
        ELSE 'other'
    END AS prompt,
    count(*) AS comebacks,
    count(*) FILTER (list_contains(events, 'iap_request_payment_success')) AS purchased,
    count(*) FILTER (later <= date + 7) AS stayed,
    count(*) FILTER (later IS NULL AND date + 7 > (FROM last_day)) AS undecided
FROM judged
WHERE date > prior + 7
GROUP BY ALL
