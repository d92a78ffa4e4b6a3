WITH ${marts}
SELECT
    d.game, d.date,
    count(DISTINCT user_id) FILTER (a.date = d.date) AS users_1d,
    count(DISTINCT user_id) FILTER (a.date > d.date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT game, date FROM activity) d
JOIN activity a ON a.game = d.game AND a.date BETWEEN d.date - 27 AND d.date
GROUP BY d.game, d.date
