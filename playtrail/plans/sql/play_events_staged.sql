SELECT * EXCLUDE (_params)
FROM (${floored_deliveries})
