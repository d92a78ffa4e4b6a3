-- Common table expressions: the stored marts after one run over the days in the relation run_days.
properties AS (
    WITH play_rows AS (
        FROM (${play_events_staged}) WHERE date IN (FROM run_days) AND id NOT IN (SELECT id FROM stored_properties)
    )
    FROM stored_properties UNION ALL FROM (${properties_rule})
),
all_instances AS (
    WITH social_rows AS (FROM (${participation_events}) WHERE date IN (FROM run_days))
    FROM stored_instances ANTI JOIN run_days ON date = day UNION ALL FROM (${instances_rule})
),
creators AS (
    WITH candidates AS (
        FROM all_instances
        WHERE date IN (FROM run_days)
            AND md5(concat(user_id, '-', game, '-', social_session_id)) NOT IN (SELECT id FROM stored_creators)
    )
    FROM stored_creators UNION ALL FROM (${creators_rule})
),
interactions AS (
    WITH redone AS (SELECT day - unnest(range(interaction_days))::INT FROM run_days, windows),
    instances AS (FROM all_instances WHERE date IN (FROM redone))
    FROM stored_interactions WHERE date_interaction NOT IN (FROM redone) UNION ALL FROM (${interactions_rule})
),
metrics AS (
    WITH redone AS (SELECT day - unnest(range(metric_days))::INT FROM run_days, windows),
    credited AS (FROM (${credited_interactions}) WHERE date_interaction IN (FROM redone))
    FROM stored_metrics WHERE date_interaction NOT IN (FROM redone) UNION ALL FROM (${metrics_rule})
)
