WITH ${marts}
FROM (${partition_summary})
