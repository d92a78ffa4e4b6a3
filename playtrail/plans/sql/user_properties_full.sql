WITH ${marts}
FROM players
