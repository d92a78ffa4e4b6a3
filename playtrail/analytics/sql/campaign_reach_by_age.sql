WITH ${marts},
ages AS (
    SELECT
        campaign_name, game, session_age,
        count(DISTINCT user_id) AS users, count(DISTINCT social_session_id) AS social_sessions
    FROM credited
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT count(DISTINCT user_id)
        FROM credited c
        WHERE c.campaign_name = a.campaign_name AND c.game = a.game AND c.session_age <= a.session_age
    ) AS cumulative_users
FROM ages a
