-- A query on the marts that a full build and three daily runs leave.
WITH ${marts_as_of 2022-04-27}, ${usual_windows}
FROM (${three_daily_runs $1})
