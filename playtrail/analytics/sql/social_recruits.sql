WITH ${marts},
first_visits AS (
    FROM instances QUALIFY row_number() OVER (PARTITION BY user_id, game ORDER BY time, social_session_id) = 1
)
SELECT
    v.user_id, v.game, min(c.user_id) AS recruiter, v.social_session_id, v.time AS joined_at, v.date AS acquisition_date
FROM first_visits v
JOIN players p ON p.user_id = v.user_id AND p.game = v.game AND p.acquisition_date = v.date
JOIN creators c ON c.game = v.game AND c.social_session_id = v.social_session_id AND c.time < v.time
WHERE c.user_id IS NOT NULL
GROUP BY ALL
