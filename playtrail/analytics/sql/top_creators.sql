WITH ${marts}
SELECT
    game, country_code, session_creator,
    count(DISTINCT user_id) AS visitors, count(DISTINCT social_session_id) AS social_sessions,
    (rank() OVER (PARTITION BY game, country_code ORDER BY count(DISTINCT user_id) DESC))::INT AS creator_rank
FROM interactions
WHERE user_id <> session_creator
GROUP BY game, country_code, session_creator
QUALIFY creator_rank <= 10
