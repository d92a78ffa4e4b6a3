-- Common table expressions: the marts of all feed rows, and what reports commonly derive from them.
first_day AS (SELECT DATE '2022-01-01'),
play_rows AS (${play_events_staged}),
social_rows AS (${participation_events}),
${marts_of_rows},
sessions AS (SELECT DISTINCT * EXCLUDE (id) FROM properties WHERE play_session_id IS NOT NULL),
players AS (${players_rule}),
activity AS (SELECT DISTINCT user_id, game, date FROM play_rows WHERE user_id IS NOT NULL AND game IS NOT NULL),
last_day AS (SELECT max(date) FROM play_rows)
