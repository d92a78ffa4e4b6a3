WITH ${marts}
FROM interactions
