WITH interactions AS (${interactions_visitor_acquisition}),
credited AS (FROM (${credited_interactions}) WHERE advertised_game = game)
FROM (${metrics_rule})
