SELECT DISTINCT
    user_id, game, e.social_session_id, e.time AS entry_time, p.time AS purchase_time,
    epoch_us(p.time) - epoch_us(e.time) AS delay_micros
FROM (${participation_events}) e JOIN (${play_events_staged}) p USING (user_id, game)
WHERE e.event = 'context_change' AND p.event = 'iap_request_payment_success'
    AND delay_micros BETWEEN 0 AND 3_600_000_000
