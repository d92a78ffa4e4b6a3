-- A common table expression: how many days a run replaces of the last two marts.
windows AS (SELECT 2 AS interaction_days, 1 AS metric_days)
