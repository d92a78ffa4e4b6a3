-- Interactions of the relations instances and creators.
SELECT
    i.date AS date_interaction, game, country_code, i.user_id, c.acquisition_date, social_session_id,
    c.date AS session_creation_date, c.user_id AS session_creator, (i.date - c.date)::INT AS session_age
FROM instances i JOIN creators c USING (social_session_id, game, country_code)
WHERE CASE WHEN i.date = c.date THEN i.user_id <> c.user_id ELSE true END
