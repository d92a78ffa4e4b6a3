WITH daily AS (${after_daily_runs SELECT mart, day, content, count(*) AS m FROM (${mart_rows}) GROUP BY ALL}),
rebuilt AS (WITH ${marts_as_of 2022-04-30} SELECT mart, day, content, count(*) AS n FROM (${mart_rows}) GROUP BY ALL),
copies AS (
    SELECT mart, coalesce(daily.day, rebuilt.day) AS day, coalesce(m, 0) AS m, coalesce(n, 0) AS n
    FROM daily FULL JOIN rebuilt USING (mart, content)
)
SELECT
    mart, day, sum(least(m, n))::BIGINT AS same_rows,
    sum(greatest(m - n, 0))::BIGINT AS only_daily, sum(greatest(n - m, 0))::BIGINT AS only_full
FROM copies
GROUP BY ALL
