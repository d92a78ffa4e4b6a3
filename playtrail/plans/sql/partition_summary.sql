SELECT mart, day, count(*) AS row_count, count(DISTINCT session) AS sessions
FROM (${mart_rows})
GROUP BY ALL
