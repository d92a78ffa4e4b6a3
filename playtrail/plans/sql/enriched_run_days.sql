-- The events of the relation run_days with the relation properties.
WITH play_rows AS (FROM (${play_events_staged}) WHERE date IN (FROM run_days)) FROM (${enrichment_rule})
