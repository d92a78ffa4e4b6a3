-- Every player at each of the given ages that they have reached, and whether they were active that day.
SELECT
    *,
    EXISTS (
        FROM activity a WHERE a.user_id = p.user_id AND a.game = p.game AND a.date = p.acquisition_date + p.age
    ) AS is_retained
FROM (SELECT *, unnest($1)::INT AS age FROM players) p
WHERE acquisition_date + age <= (FROM last_day)
