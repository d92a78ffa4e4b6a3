-- Common table expressions: the five marts of the relations play_rows and social_rows.
properties AS (${properties_rule}),
all_instances AS (${instances_rule}),
instances AS (FROM all_instances WHERE date >= (FROM first_day)),
creators AS (WITH candidates AS (FROM instances) FROM (${creators_rule})),
interactions AS (${interactions_rule}),
credited AS (${credited_interactions}),
metrics AS (${metrics_rule})
