-- The relation stored after the daily run for the given day.
WITH candidates AS (
    FROM instances
    WHERE date = DATE '$1' AND md5(concat(user_id, '-', game, '-', social_session_id)) NOT IN (SELECT id FROM stored)
)
FROM stored UNION ALL FROM (${creators_rule})
