SELECT DISTINCT * EXCLUDE (date), timezone('UTC', time)::DATE AS event_date
FROM (${play_events_staged})
