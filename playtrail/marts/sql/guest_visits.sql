-- The instances with every other user who created their session, in whichever country.
SELECT game, i.user_id, i.date, c.user_id AS session_creator
FROM instances i JOIN creators c USING (game, social_session_id)
WHERE i.user_id <> c.user_id
