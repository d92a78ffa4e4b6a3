WITH ${marts},
counted AS (
    SELECT
        *,
        count(DISTINCT user_id) OVER (PARTITION BY game, social_session_id, date) AS users_that_day,
        count(DISTINCT date) OVER (PARTITION BY game, social_session_id, user_id) AS days_of_user
    FROM instances
    WHERE game IS NOT NULL
)
SELECT
    game, social_session_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days,
    count(DISTINCT user_id) AS users, count(DISTINCT country_code) AS countries,
    count(DISTINCT user_id) FILTER (days_of_user >= 2) AS returning_users,
    first(date ORDER BY users_that_day DESC, date) AS peak_date, max(users_that_day) AS peak_users
FROM counted
GROUP BY ALL
