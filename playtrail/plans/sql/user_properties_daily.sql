SELECT
    third_run.*,
    CASE
        WHEN third_run IS DISTINCT FROM second_run THEN DATE '2022-04-30'
        WHEN second_run IS DISTINCT FROM first_run THEN DATE '2022-04-29'
        WHEN first_run IS DISTINCT FROM built THEN DATE '2022-04-28'
    END AS changed_on
FROM (${players_as_of 2022-04-30}) third_run
LEFT JOIN (${players_as_of 2022-04-29}) second_run USING (user_id, game)
LEFT JOIN (${players_as_of 2022-04-28}) first_run USING (user_id, game)
LEFT JOIN (${players_as_of 2022-04-27}) built USING (user_id, game)
