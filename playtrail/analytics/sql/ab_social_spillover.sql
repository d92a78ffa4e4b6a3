WITH ${marts},
enrolled AS (FROM (${ab_assignments}) WHERE groups_seen = 1),
met AS (
    SELECT guest.ab_test, guest.game, guest.user_id, bool_or(host.ab_group <> guest.ab_group) AS is_exposed
    FROM (${guest_visits}) i
    JOIN enrolled guest ON guest.user_id = i.user_id AND guest.game = i.game
    JOIN enrolled host ON host.user_id = i.session_creator AND host.game = i.game AND host.ab_test = guest.ab_test
    WHERE i.date >= greatest(guest.assigned_date, host.assigned_date)
    GROUP BY ALL
)
SELECT
    ab_test, ab_group, count(*) AS players, count(is_exposed) AS visitors, count(*) FILTER (is_exposed) AS exposed,
    exposed / count(*) AS exposed_share
FROM enrolled LEFT JOIN met USING (ab_test, game, user_id)
GROUP BY ab_test, ab_group
