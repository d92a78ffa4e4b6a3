WITH above AS (${recruiter_chains}),
members AS (SELECT user_id, game FROM above UNION SELECT ancestor, game FROM above),
origins AS (SELECT user_id, game, arg_max(ancestor, distance) AS root, max(distance) AS depth FROM above GROUP BY ALL)
SELECT
    user_id, game, coalesce(root, user_id) AS root_user_id, coalesce(depth, 0) AS generation,
    (SELECT count(*) FROM above a WHERE a.ancestor = m.user_id AND a.game = m.game) AS descendants
FROM members m LEFT JOIN origins USING (user_id, game)
