-- The events of the social feed, from its floor on, that place a user in a social session.
SELECT *
FROM social_feed
WHERE date >= DATE '2022-01-01' AND social_session_id IS NOT NULL AND event IN (
    'game_play_start', 'context_change', 'player_online_message', 'social_display_show', 'social_plugin_invite'
)
