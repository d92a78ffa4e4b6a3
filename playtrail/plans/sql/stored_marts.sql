-- Common table expressions: the five marts under the names by which the next run reads them.
stored_properties AS (FROM properties),
stored_instances AS (FROM all_instances),
stored_creators AS (FROM creators),
stored_interactions AS (FROM interactions),
stored_metrics AS (FROM metrics)
