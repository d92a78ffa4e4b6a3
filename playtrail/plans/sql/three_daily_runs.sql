-- A query on the marts that three daily runs make of those at hand.
WITH run_days AS (SELECT DATE '2022-04-28' AS day), ${stored_marts}, ${marts_after_run}
FROM (
    WITH run_days AS (SELECT DATE '2022-04-29' AS day), ${stored_marts}, ${marts_after_run}
    FROM (
        WITH run_days AS (SELECT DATE '2022-04-30' AS day), ${stored_marts}, ${marts_after_run}
        FROM ($1)
    )
)
