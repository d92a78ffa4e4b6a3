WITH ${marts},
deliveries AS (
    SELECT
        coalesce(user_id, first_user_id) AS user_id, coalesce(game, first_game) AS game, play_session_id, time, date,
        CASE WHEN ${params_are_an_object} THEN _params END AS object
    FROM (${floored_deliveries}) LEFT JOIN sessions USING (play_session_id)
    WHERE event = 'iap_request_payment_success'
),
purchases AS (
    SELECT
        user_id, game, play_session_id, time,
        CASE WHEN [k FOR k IN json_keys(object) IF k = 'sku'] = ['sku'] AND json_type(object, '$.sku') = 'VARCHAR'
            THEN object ->> '$.sku'
        END AS sku,
        CASE WHEN [k FOR k IN json_keys(object) IF k = 'price_cents'] = ['price_cents']
            AND json_type(object, '$.price_cents') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> '$.price_cents' AS BIGINT)
        END AS price_cents,
        min(date) AS date, count(*) AS deliveries
    FROM deliveries
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT
    p.*, (date - acquisition_date)::INT AS age,
    CASE WHEN price_cents ISNULL THEN 'no_price' WHEN user_id ISNULL OR game ISNULL THEN 'no_buyer' ELSE 'ok' END AS status
FROM purchases p LEFT JOIN players USING (user_id, game)
