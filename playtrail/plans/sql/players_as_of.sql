-- User properties from the feed rows up to the given day.
WITH ${marts_as_of $1},
sessions AS (SELECT DISTINCT * EXCLUDE (id) FROM properties WHERE play_session_id IS NOT NULL)
FROM (${players_rule})
