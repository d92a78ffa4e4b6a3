WITH ${marts},
weeks AS (SELECT DISTINCT user_id, game, date_trunc('week', date)::DATE AS week_start FROM activity),
this_week AS (SELECT *, week_start = min(week_start) OVER (PARTITION BY user_id, game) AS is_first FROM weeks),
week_before AS (SELECT user_id, game, week_start + 7 AS week_start, true AS was_active FROM weeks)
SELECT
    game, week_start,
    count(*) FILTER (is_first) AS new_users,
    count(*) FILTER (NOT is_first AND was_active) AS retained_users,
    count(*) FILTER (NOT is_first AND was_active IS NULL) AS resurrected_users,
    count(*) FILTER (is_first IS NULL) AS churned_users
FROM this_week FULL JOIN week_before USING (user_id, game, week_start)
WHERE week_start <= (FROM last_day)
GROUP BY ALL
