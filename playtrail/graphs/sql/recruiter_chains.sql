-- Every recruit with each of the players above them, and how many links lie between the two.
WITH RECURSIVE links AS (${social_recruits}),
chains AS (
    SELECT user_id, game, recruiter AS ancestor, 1 AS distance FROM links
    UNION ALL
    SELECT c.user_id, c.game, l.recruiter, distance + 1
    FROM chains c JOIN links l ON l.user_id = c.ancestor AND l.game = c.game
)
FROM chains
