WITH ${marts},
first_run AS (WITH stored AS (FROM creators WHERE date <= DATE '2022-04-27') FROM (${creators_after_run 2022-04-28})),
second_run AS (WITH stored AS (FROM first_run) FROM (${creators_after_run 2022-04-29})),
third_run AS (WITH stored AS (FROM second_run) FROM (${creators_after_run 2022-04-30}))
FROM third_run
