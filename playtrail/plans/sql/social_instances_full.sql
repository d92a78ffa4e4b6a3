WITH ${marts}
FROM all_instances
