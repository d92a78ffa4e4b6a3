WITH ${marts},
durations AS (SELECT *, (coalesce(first_purchase_date, (FROM last_day)) - acquisition_date)::INT AS age FROM players),
payers AS (SELECT game, age, count(*) AS new_payers FROM durations WHERE first_purchase_date IS NOT NULL GROUP BY ALL),
risks AS (
    SELECT game, age, (SELECT count(*) FROM durations d WHERE d.game = p.game AND d.age >= p.age) AS at_risk, new_payers
    FROM payers p
)
SELECT *, 1 - product(1 - new_payers / at_risk) OVER (PARTITION BY game ORDER BY age) AS payer_share
FROM risks
