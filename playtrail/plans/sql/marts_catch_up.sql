WITH ${marts_as_of 2022-04-20}, ${usual_windows}
FROM (
    WITH run_days AS (SELECT DATE '2022-04-21' + range::INT AS day FROM range(10)), ${stored_marts}, ${marts_after_run}
    FROM metrics
)
