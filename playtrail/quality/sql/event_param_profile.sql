WITH shaped AS (
    SELECT
        event, date, _params,
        CASE
            WHEN _params IS NULL THEN 'missing'
            WHEN ${params_are_an_object} THEN 'object'
            ELSE 'other'
        END AS shape
    FROM (${feed_rows})
    WHERE feed <> 'social_feed'
),
keyed AS (SELECT *, list_distinct(json_keys(CASE WHEN shape = 'object' THEN _params END)) AS keys FROM shaped)
SELECT event, shape, param_key, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, unnest(CASE WHEN len(keys) > 0 THEN keys ELSE [NULL] END) AS param_key FROM keyed)
GROUP BY ALL
