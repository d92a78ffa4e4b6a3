WITH ${marts_as_of 2022-04-27}, ${usual_windows}
FROM (${enrichment_rule}) UNION ALL FROM (
    WITH run_days AS (SELECT DATE '2022-04-28' AS day), ${stored_marts}, ${marts_after_run}
    FROM (${enriched_run_days}) UNION ALL FROM (
        WITH run_days AS (SELECT DATE '2022-04-29' AS day), ${stored_marts}, ${marts_after_run}
        FROM (${enriched_run_days}) UNION ALL FROM (
            WITH run_days AS (SELECT DATE '2022-04-30' AS day), ${stored_marts}, ${marts_after_run}
            FROM (${enriched_run_days})
        )
    )
)
