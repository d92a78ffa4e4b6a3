WITH old_rows AS (
    WITH ${marts_as_of 2022-04-13} SELECT mart, day, content, count(*) AS m FROM (${mart_rows}) GROUP BY ALL
),
new_rows AS (WITH ${marts} SELECT mart, day, content, count(*) AS n FROM (${mart_rows}) GROUP BY ALL),
repaired AS (
    SELECT
        unnest(['social_instances', 'session_interactions', 'campaign_metrics']) AS mart,
        DATE '2022-04-07' + range::INT AS day
    FROM range(7)
),
copies AS (
    SELECT mart, day, coalesce(m, 0) AS m, coalesce(n, 0) AS n
    FROM repaired LEFT JOIN (FROM old_rows FULL JOIN new_rows USING (mart, day, content)) USING (mart, day)
)
SELECT
    mart, day, sum(m)::BIGINT AS rows_before, sum(n)::BIGINT AS rows_after,
    sum(greatest(m - n, 0))::BIGINT AS rows_removed, sum(greatest(n - m, 0))::BIGINT AS rows_added
FROM copies
GROUP BY ALL
