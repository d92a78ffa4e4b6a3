WITH ${marts_as_of 2022-04-30},
touches AS (
    SELECT play_session_id, max(date) AS refreshed_on FROM (${property_events}) WHERE date > '2022-04-27' GROUP BY ALL
)
SELECT p.*, t.refreshed_on
FROM properties p LEFT JOIN touches t ON p.play_session_id IS NOT DISTINCT FROM t.play_session_id
