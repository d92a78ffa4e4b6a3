WITH ${marts},
links AS (${social_recruits}),
roles AS (
    SELECT
        game, date_trunc('week', acquisition_date)::DATE AS week_start,
        EXISTS (FROM links l WHERE l.game = p.game AND l.user_id = p.user_id) AS is_recruit,
        (SELECT count(*) FROM links l WHERE l.game = p.game AND l.recruiter = p.user_id) AS brought
    FROM players p
    WHERE first_channel = 'anonymous_channel'
)
SELECT
    game, week_start, count(*) AS players, count(*) FILTER (is_recruit) AS recruited,
    count(*) FILTER (brought > 0) AS recruiters, sum(brought)::BIGINT AS recruits, avg(brought) AS k_factor
FROM roles
GROUP BY ALL
