WITH first_day AS (SELECT DATE '2022-04-24'),
play_rows AS (FROM (${play_deliveries}) WHERE date >= (FROM first_day)),
social_rows AS (FROM (${participation_events}) WHERE date >= (FROM first_day)),
${marts_of_rows}
FROM metrics
