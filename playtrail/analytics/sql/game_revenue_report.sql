WITH ledger AS (SELECT *, min(date) OVER (PARTITION BY user_id, game) AS first_date FROM (${purchase_ledger})),
days AS (
    SELECT game, date, count(DISTINCT user_id) AS active_users FROM (${play_events_staged}) WHERE game NOTNULL GROUP BY ALL
)
SELECT
    game, date, active_users, count(status) AS purchases, count(status) - count(price_cents) AS unpriced,
    count(DISTINCT user_id) AS payers, count(DISTINCT user_id) FILTER (date = first_date) AS new_payers,
    coalesce(sum(price_cents), 0) / 100 AS revenue, revenue / nullif(active_users, 0) AS revenue_per_user
FROM days LEFT JOIN ledger USING (game, date)
GROUP BY game, date, active_users
