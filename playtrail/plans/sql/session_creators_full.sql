WITH ${marts}
FROM creators
