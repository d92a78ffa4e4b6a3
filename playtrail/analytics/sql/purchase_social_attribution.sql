WITH ${marts}
SELECT
    play_session_id, first_user_id, first_game, first_purchase_time,
    first(t.social_session_id ORDER BY t.time DESC, t.social_session_id) AS social_session_id,
    max(t.time) AS touch_time,
    count(DISTINCT t.social_session_id) AS touched_sessions
FROM sessions
LEFT JOIN social_rows t ON t.user_id = first_user_id AND t.game = first_game
    AND epoch_us(first_purchase_time) - epoch_us(t.time) BETWEEN 0 AND 86_400_000_000
WHERE first_purchase_time IS NOT NULL
GROUP BY ALL
