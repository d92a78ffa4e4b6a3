WITH ${marts},
dormant AS (
    SELECT user_id
    FROM (SELECT user_id, date FROM play_rows UNION ALL SELECT user_id, date FROM social_feed)
    WHERE user_id <> ''
    GROUP BY user_id
    HAVING max(date) < DATE '2022-04-01'
),
stored(mart, day, owner, creator) AS (
    SELECT 'session_properties', acquisition_date, first_user_id, NULL FROM properties
    UNION ALL SELECT 'social_instances', date, user_id, NULL FROM all_instances
    UNION ALL SELECT 'session_creators', date, user_id, NULL FROM creators
    UNION ALL SELECT 'session_interactions', date_interaction, user_id, session_creator FROM interactions
    UNION ALL SELECT 'campaign_metrics', date_interaction, NULL, session_creator FROM metrics
),
judged AS (
    SELECT *, CASE WHEN owner IN (FROM dormant) THEN 'deleted' WHEN creator IN (FROM dormant) THEN 'masked' END AS fate
    FROM stored
)
SELECT
    mart, day, count(*) AS rows_before, count(*) FILTER (fate IS DISTINCT FROM 'deleted') AS rows_after,
    count(*) FILTER (fate = 'deleted') AS rows_deleted, count(*) FILTER (fate = 'masked') AS rows_masked
FROM judged
GROUP BY mart, day
