WITH ${marts},
usable AS (
    SELECT *, coalesce(first_user_id <> '' AND NOT starts_with(first_user_id, 'guest-'), false) AS is_signed_in
    FROM sessions
    WHERE first_game NOTNULL AND acquisition_time NOTNULL AND first_global_user_id <> ''
),
adopted AS (
    SELECT DISTINCT ON (guest.play_session_id)
        account.first_user_id AS user_id, first_game AS game, guest.acquisition_date AS guest_date
    FROM usable guest JOIN usable account USING (first_global_user_id, first_game)
    WHERE NOT guest.is_signed_in AND account.is_signed_in AND account.acquisition_time >= guest.acquisition_time
    ORDER BY account.acquisition_time, account.first_user_id
)
SELECT
    user_id, game, acquisition_date, count(guest_date) AS guest_sessions,
    least(acquisition_date, min(guest_date)) AS first_seen_date
FROM players LEFT JOIN adopted USING (user_id, game)
WHERE user_id <> '' AND NOT starts_with(user_id, 'guest-')
GROUP BY user_id, game, acquisition_date
