WITH ${marts},
rates AS (
    SELECT game, age, avg(is_retained::INT) AS rate FROM (${player_ages range(1, 15)}) GROUP BY ALL HAVING rate > 0
)
SELECT
    game,
    count(rate)::INT AS points,
    CASE WHEN points >= 2 THEN regr_intercept(ln(rate), ln(age)) END AS intercept,
    CASE WHEN points >= 2 THEN regr_slope(ln(rate), ln(age)) END AS slope,
    exp(intercept + slope * ln(30)) AS projected_d30
FROM (SELECT DISTINCT game FROM players) LEFT JOIN rates USING (game)
GROUP BY game
