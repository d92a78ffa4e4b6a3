WITH lags AS (
    SELECT feed, (date - timezone('UTC', time)::DATE)::INT AS lag_days, count(*) AS row_count
    FROM (${feed_rows})
    GROUP BY ALL
)
SELECT
    *,
    (SELECT sum(row_count) FROM lags o WHERE o.feed = l.feed AND o.lag_days <= l.lag_days)
        / (SELECT sum(row_count) FROM lags o WHERE o.feed = l.feed AND o.lag_days IS NOT NULL) AS cumulative_share
FROM lags l
