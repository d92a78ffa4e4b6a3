-- Every row of the five play feeds under common column names, before any date floor.
SELECT
    feed,
    md5(coalesce(play_session_id, '') || '-' || coalesce(channel, '')) AS id,
    date, time, global_user_id, user_id, country_code, country_name, play_session_id, channel, game,
    app_version, app_build, event, web_url, entry_point,
    regexp_extract_all(event, 'ab_([^\n]*)', 1)[1] AS ab_test,
    CASE WHEN contains(_params, '"' || event || '":"')
        THEN regexp_extract_all(_params, '"' || regexp_escape(event) || '":"([^"\n]*)"', 1)[1]
    END AS ab_group,
    _params
FROM (
    SELECT 1 AS feed, * REPLACE (user_id::VARCHAR AS user_id) FROM play_feed_1
    UNION ALL BY NAME
    SELECT 2 AS feed, * REPLACE (user_id::VARCHAR AS user_id) FROM play_feed_2
    UNION ALL BY NAME
    SELECT 3 AS feed, * REPLACE (user_id::VARCHAR AS user_id), anonymous_user_id AS global_user_id FROM play_feed_3
    UNION ALL BY NAME
    SELECT 4 AS feed, * REPLACE (user_id::VARCHAR AS user_id) FROM play_feed_4
    UNION ALL BY NAME
    SELECT 5 AS feed, *, facebook_entrypoint AS entry_point FROM play_feed_5
)
