-- The rows of the five play feeds from each feed's own floor on.
FROM (${play_deliveries})
WHERE date >= CASE feed WHEN 3 THEN DATE '2022-04-01' ELSE DATE '2020-09-10' END
