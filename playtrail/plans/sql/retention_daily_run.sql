WITH versions AS (
    SELECT *, DATE '2022-04-27' AS day FROM (${retention_as_of 2022-04-27})
    UNION ALL SELECT *, DATE '2022-04-28' FROM (${retention_as_of 2022-04-28})
    UNION ALL SELECT *, DATE '2022-04-29' FROM (${retention_as_of 2022-04-29})
    UNION ALL SELECT *, DATE '2022-04-30' FROM (${retention_as_of 2022-04-30})
),
compared AS (
    SELECT *, lag((day + 1, cohort_size, retained)) OVER so_far IS DISTINCT FROM (day, cohort_size, retained) AS is_changed
    FROM versions
    WINDOW so_far AS (PARTITION BY acquisition_date, game, first_country_code, first_channel, age ORDER BY day)
)
SELECT * EXCLUDE (day, is_changed), max(day) FILTER (is_changed AND day > DATE '2022-04-27') OVER own AS changed_on
FROM compared
WINDOW own AS (PARTITION BY acquisition_date, game, first_country_code, first_channel, age)
QUALIFY day = DATE '2022-04-30'
