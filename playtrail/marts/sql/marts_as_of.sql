-- Common table expressions: the marts of the feed rows up to the given day.
first_day AS (SELECT DATE '2022-01-01'),
play_rows AS (FROM (${play_events_staged}) WHERE date <= DATE '$1'),
social_rows AS (FROM (${participation_events}) WHERE date <= DATE '$1'),
${marts_of_rows}
