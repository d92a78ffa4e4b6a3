WITH ${marts}
FROM properties
