-- Every row of the five marts with its table, partition day and session, and as text for comparison.
SELECT 'session_properties' AS mart, acquisition_date AS day, play_session_id AS session, to_json(t) AS content
FROM properties t
UNION ALL SELECT 'social_instances', date, social_session_id, to_json(t) FROM all_instances t
UNION ALL SELECT 'session_creators', date, social_session_id, to_json(t) FROM creators t
UNION ALL SELECT 'session_interactions', date_interaction, social_session_id, to_json(t) FROM interactions t
UNION ALL SELECT 'campaign_metrics', date_interaction, social_session_id, to_json(t) FROM metrics t
