WITH ${marts},
edges AS (
    SELECT
        game, session_creator, user_id,
        count(DISTINCT social_session_id) AS social_sessions, count(DISTINCT date_interaction) AS active_days,
        min(date_interaction) AS first_date, max(date_interaction) AS last_date
    FROM interactions
    WHERE user_id <> session_creator
    GROUP BY ALL
)
SELECT
    *,
    EXISTS (
        FROM edges back
        WHERE back.game = e.game AND back.user_id = e.session_creator AND back.session_creator = e.user_id
    ) AS mutual
FROM edges e
