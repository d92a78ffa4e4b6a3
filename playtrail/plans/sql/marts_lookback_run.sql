WITH ${marts_as_of 2022-04-27}, windows AS (SELECT 5 AS interaction_days, 4 AS metric_days)
FROM (${three_daily_runs FROM metrics})
