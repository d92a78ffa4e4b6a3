WITH paid AS (${paid_players}),
credited AS (
    SELECT c.user_id, c.game, arg_min(p.campaign_name, distance) AS campaign_name, min(distance) AS distance
    FROM (FROM (${recruiter_chains}) ANTI JOIN paid USING (user_id, game)) c
    JOIN paid p ON p.user_id = c.ancestor AND p.game = c.game
    GROUP BY c.user_id, c.game
)
SELECT
    game, campaign_name, paid_players, count(*) FILTER (distance = 1) AS direct_recruits,
    count(distance) AS all_recruits, coalesce(max(distance), 0) AS max_distance
FROM (SELECT game, campaign_name, count(*) AS paid_players FROM paid GROUP BY ALL)
LEFT JOIN credited USING (game, campaign_name)
GROUP BY ALL
