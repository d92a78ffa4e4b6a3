-- Social instances of the relation social_rows, which holds participation events.
SELECT DISTINCT timezone('UTC', time)::DATE AS date, time, user_id, game, country_code, social_session_id
FROM (
    FROM social_rows
    QUALIFY rank() OVER (PARTITION BY date, game, social_session_id, user_id ORDER BY time NULLS FIRST) = 1
)
