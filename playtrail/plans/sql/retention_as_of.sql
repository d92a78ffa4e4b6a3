-- Cohort retention from the feed rows up to the given day.
WITH arrived AS (FROM (${play_events_staged}) WHERE date <= DATE '$1'),
players AS (${players_as_of $1}),
activity AS (SELECT DISTINCT user_id, game, date FROM arrived),
last_day AS (SELECT max(date) FROM arrived)
FROM (${retention_rule})
