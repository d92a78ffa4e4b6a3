WITH ${marts}
FROM (${enrichment_rule})
