WITH ${marts},
purchases AS (
    SELECT
        user_id, game, min(date) AS date,
        try_cast(regexp_extract(_params, '"price_cents": *(-?[0-9]+) *[,}]', 1) AS BIGINT) AS price
    FROM (${floored_deliveries})
    WHERE event = 'iap_request_payment_success'
    GROUP BY user_id, game, play_session_id, time, regexp_extract_all(_params, '"sku":"([^"\n]*)"', 1)[1], price
),
sourced AS (
    SELECT
        user_id, game, p.acquisition_date, age, campaign_name,
        CASE WHEN campaign_name NOTNULL THEN 'paid' WHEN recruiter NOTNULL THEN 'social' ELSE 'organic' END AS source
    FROM (${player_ages [0, 1, 7, 14, 30]}) p
    LEFT JOIN (${paid_players}) USING (user_id, game)
    LEFT JOIN (${social_recruits}) USING (user_id, game)
)
SELECT
    s.game, source, campaign_name, age,
    count(DISTINCT s.user_id) AS players,
    count(DISTINCT p.user_id) AS payers,
    coalesce(sum(price), 0)::BIGINT AS revenue_cents,
    count(p.user_id) - count(price) AS unpriced_purchases,
    revenue_cents / count(DISTINCT s.user_id) AS cents_per_player
FROM sourced s
LEFT JOIN purchases p ON p.user_id = s.user_id AND p.game = s.game AND p.date <= s.acquisition_date + s.age
GROUP BY s.game, source, campaign_name, age
