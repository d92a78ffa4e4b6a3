-- The relation play_rows with the relation properties.
SELECT
    e.feed, e.date, e.time, e.play_session_id, e.channel, e.game, e.user_id, e.event,
    p.acquisition_date, p.first_user_id, p.first_country_code, p.first_entry_point,
    p.ab_test AS session_ab_test, p.ab_group AS session_ab_group,
    epoch_us(e.time) - epoch_us(p.acquisition_time) AS micros_in_session
FROM play_rows e LEFT JOIN properties p ON e.id = p.id AND e.play_session_id = p.play_session_id
