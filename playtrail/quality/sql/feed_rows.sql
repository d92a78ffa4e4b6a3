-- Every delivered row of the six feeds, with its table's name and its whole content as text.
SELECT 'play_feed_1' AS feed, date, time, event, game, play_session_id, _params, to_json(t) AS content
FROM play_feed_1 t
UNION ALL SELECT 'play_feed_2', date, time, event, game, play_session_id, _params, to_json(t) FROM play_feed_2 t
UNION ALL SELECT 'play_feed_3', date, time, event, game, play_session_id, _params, to_json(t) FROM play_feed_3 t
UNION ALL SELECT 'play_feed_4', date, time, event, game, play_session_id, _params, to_json(t) FROM play_feed_4 t
UNION ALL SELECT 'play_feed_5', date, time, event, game, play_session_id, _params, to_json(t) FROM play_feed_5 t
UNION ALL SELECT 'social_feed', date, time, event, game, NULL, NULL, to_json(t) FROM social_feed t
