WITH purchases AS (FROM (${play_events_staged}) WHERE event = 'iap_request_payment_success'),
assigned AS (
    SELECT
        *,
        EXISTS (
            FROM purchases p
            WHERE p.user_id = a.user_id AND p.game = a.game AND p.date - a.assigned_date BETWEEN 0 AND 7
        ) AS bought
    FROM (${ab_assignments}) a
),
arms AS (
    SELECT
        ab_test, ab_group, count(*) FILTER (groups_seen = 1) AS players,
        count(*) FILTER (groups_seen > 1) AS mixed_players, count(*) FILTER (groups_seen = 1 AND bought) AS converted,
        converted / nullif(players, 0) AS conversion
    FROM assigned
    GROUP BY ab_test, ab_group
),
compared AS (
    SELECT g.*, c.conversion AS c, c.players AS m, (g.converted + c.converted) / (g.players + c.players) AS p
    FROM arms g LEFT JOIN arms c ON c.ab_test = g.ab_test AND c.ab_group = 'control' AND g.ab_group <> 'control'
)
SELECT
    * EXCLUDE (c, m, p),
    CASE WHEN players > 0 AND m > 0 AND p > 0 AND p < 1
        THEN (conversion - c) / sqrt(p * (1 - p) * (1 / players + 1 / m))
    END AS z_score
FROM compared
