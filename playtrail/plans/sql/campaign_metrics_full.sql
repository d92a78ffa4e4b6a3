WITH ${marts}
FROM metrics
