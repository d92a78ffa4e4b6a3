WITH ${marts}
FROM (${retention_rule})
