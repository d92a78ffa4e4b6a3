WITH ${marts},
observed AS (
    SELECT
        user_id, game, first_purchase_date - acquisition_date <= 7 AS has_paid,
        bool_or(is_retained AND age = 1) AS on_day_1, bool_or(is_retained AND age = 7) AS on_day_7
    FROM (${player_ages [1, 7]})
    GROUP BY ALL
    HAVING max(age) = 7
)
SELECT
    game,
    CASE WHEN campaign_name NOTNULL THEN 'paid' WHEN recruiter NOTNULL THEN 'social' ELSE 'organic' END AS source,
    campaign_name,
    count(*) AS players, count(*) FILTER (on_day_1) AS retained_d1, count(*) FILTER (on_day_7) AS retained_d7,
    count(*) FILTER (has_paid) AS payers_d7
FROM observed
LEFT JOIN (${paid_players}) USING (user_id, game)
LEFT JOIN (${social_recruits}) USING (user_id, game)
GROUP BY ALL
