SELECT
    feed,
    date,
    CASE
        WHEN time IS NULL THEN 'no_time'
        WHEN coalesce(event, '') = '' THEN 'no_event'
        WHEN coalesce(game, '') = '' THEN 'no_game'
        WHEN feed <> 'social_feed' AND coalesce(play_session_id, '') = '' THEN 'no_session'
        WHEN timezone('UTC', time)::DATE > date THEN 'clock_ahead'
        WHEN timezone('UTC', time)::DATE < date - 7 THEN 'too_late'
        ELSE 'ok'
    END AS status,
    count(*) AS row_count,
    count(*) - count(DISTINCT content) AS repeated_rows
FROM (${feed_rows})
GROUP BY ALL
