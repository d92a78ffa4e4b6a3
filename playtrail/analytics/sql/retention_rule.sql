-- Cohort retention of the relations players, activity and last_day.
SELECT
    acquisition_date, game, first_country_code, first_channel, age,
    count(*) AS cohort_size, count(*) FILTER (is_retained) AS retained, avg(is_retained::INT) AS retention
FROM (${player_ages [0, 1, 2, 3, 4, 5, 6, 7, 14, 30]})
GROUP BY ALL
