-- The rows of play_rows that session properties are taken from.
SELECT *
FROM play_rows
WHERE (starts_with(event, 'ab') AND length(event) > 2) OR event IN (
    'session_start', 'local_notification_open', 'device_info', 'entry_point', 'game_play_start',
    'iap_request_payment_success'
)
