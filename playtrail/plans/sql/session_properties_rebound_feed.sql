WITH play_feed_3 AS (SELECT * EXCLUDE (global_user_id) FROM play_feed_2),
play_rows AS (${play_events_staged})
FROM (${properties_rule})
