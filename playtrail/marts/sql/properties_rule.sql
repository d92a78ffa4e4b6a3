-- Session properties of the relation play_rows.
WITH kept AS (${property_events}),
first_rows AS (
    SELECT DISTINCT ON (play_session_id) *
    FROM kept
    ORDER BY
        time NULLS FIRST, date, country_code NULLS FIRST, country_name NULLS FIRST, app_version NULLS FIRST,
        app_build NULLS FIRST, global_user_id NULLS FIRST, channel NULLS FIRST, game NULLS FIRST
),
totals AS (
    SELECT
        play_session_id,
        list(DISTINCT id) AS ids,
        first(user_id ORDER BY time NULLS FIRST, user_id) FILTER (user_id IS NOT NULL) AS first_user_id,
        min(time) FILTER (event IN ('device_info', 'entry_point')) AS entry_timestamp,
        min(time) FILTER (event = 'iap_request_payment_success') AS first_purchase_time,
        min(time) FILTER (event = 'game_play_start') AS game_play_start_timestamp,
        max(1) FILTER (event = 'local_notification_open') AS entry_point_local_notification_open,
        lower(max(web_url)) AS web_url,
        first(entry_point ORDER BY time NULLS FIRST, entry_point) FILTER (entry_point IS NOT NULL) AS first_entry_point,
        lower(max(ab_test)) AS ab_test,
        lower(max(ab_group)) AS ab_group
    FROM kept
    GROUP BY play_session_id
)
SELECT
    unnest(t.ids) AS id, t.play_session_id, f.date AS acquisition_date, f.time AS acquisition_time,
    f.country_code AS first_country_code, f.country_name AS first_country_name, f.app_version AS first_app_version,
    f.app_build AS first_app_build, f.global_user_id AS first_global_user_id, f.channel AS first_channel,
    f.game AS first_game, t.* EXCLUDE (play_session_id, ids)
FROM totals t JOIN first_rows f ON t.play_session_id IS NOT DISTINCT FROM f.play_session_id
