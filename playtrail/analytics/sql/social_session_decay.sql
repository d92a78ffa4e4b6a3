WITH ${marts},
observed AS (
    FROM (SELECT DISTINCT game, social_session_id, date, unnest(range(15))::INT AS age FROM creators)
    WHERE game IS NOT NULL AND date + age <= (SELECT max(date) FROM social_feed)
)
SELECT
    o.game, o.age,
    count(DISTINCT o.social_session_id) AS sessions,
    count(DISTINCT i.social_session_id) AS live_sessions,
    count(DISTINCT (i.social_session_id, i.user_id)) FILTER (i.user_id IS NOT NULL) AS visits,
    live_sessions / count(DISTINCT o.social_session_id) AS live_share
FROM observed o
LEFT JOIN interactions i ON i.game = o.game AND i.social_session_id = o.social_session_id AND i.session_age = o.age
GROUP BY o.game, o.age
