WITH ${marts},
creations AS (
    SELECT game, social_session_id, min(time) AS created_at, count(DISTINCT user_id) AS creators
    FROM creators
    WHERE game IS NOT NULL
    GROUP BY ALL
),
followers AS (
    SELECT game, social_session_id, min(time) AS followed_at
    FROM instances ANTI JOIN creators USING (game, social_session_id, user_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    c.*,
    epoch_us(followed_at) - epoch_us(created_at) AS lead_micros,
    EXISTS (
        FROM social_feed f
        WHERE f.game = c.game AND f.social_session_id = c.social_session_id AND f.time = c.created_at
            AND f.event = 'social_plugin_invite'
    ) AS opened_by_invite
FROM creations c LEFT JOIN followers USING (game, social_session_id)
