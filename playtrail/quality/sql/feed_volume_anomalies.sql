WITH delivered AS (SELECT feed, date, count(*) AS n FROM (${feed_rows}) GROUP BY ALL),
calendar AS (
    SELECT feed, first_day + unnest(range(last_day - first_day + 1))::INT AS date
    FROM (SELECT feed, min(date) AS first_day, max(date) AS last_day FROM delivered GROUP BY feed)
),
volumes AS (
    SELECT
        feed, date, coalesce(n, 0) AS row_count,
        CASE WHEN count(*) OVER week_before = 7 THEN quantile_disc(coalesce(n, 0), 0.5) OVER week_before END AS baseline
    FROM calendar LEFT JOIN delivered USING (feed, date)
    WINDOW week_before AS (PARTITION BY feed ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN baseline IS NULL OR baseline = 0 THEN 'unknown'
        WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS status
FROM volumes
