WITH ${marts}
SELECT
    timezone('UTC', e.time)::DATE AS event_date, e.game, l.campaign_name,
    count(DISTINCT e.user_id) AS users, count(DISTINCT e.social_session_id) AS social_sessions
FROM social_rows e
JOIN creators c USING (game, social_session_id, country_code)
JOIN acquisition_labels l ON l.user_id = c.user_id AND l.country_code = c.country_code
WHERE e.time IS NOT NULL AND e.user_id <> c.user_id AND l.campaign_name IS NOT NULL
GROUP BY ALL
