-- Each session keeps the creators of the first run that saw any.
SELECT * EXCLUDE (run)
FROM (
    (WITH ${marts_as_of 2022-04-27} SELECT 0 AS run, * FROM creators)
    UNION ALL (WITH ${marts_as_of 2022-04-28} SELECT 1, * FROM creators)
    UNION ALL (WITH ${marts_as_of 2022-04-29} SELECT 2, * FROM creators)
    UNION ALL (WITH ${marts_as_of 2022-04-30} SELECT 3, * FROM creators)
)
QUALIFY run = min(run) OVER (PARTITION BY game, social_session_id)
