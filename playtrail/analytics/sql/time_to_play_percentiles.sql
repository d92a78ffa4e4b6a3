WITH ${marts},
releases AS (
    SELECT
        first_game, first_app_version, count(*) AS n,
        list_sort(list(epoch_us(game_play_start_timestamp) - epoch_us(entry_timestamp))) AS waits
    FROM sessions
    WHERE game_play_start_timestamp >= entry_timestamp
    GROUP BY ALL
)
SELECT
    first_game, first_app_version, n AS sessions,
    waits[(50 * n + 99) // 100] AS p50_micros, waits[(90 * n + 99) // 100] AS p90_micros,
    waits[(99 * n + 99) // 100] AS p99_micros, waits[n] AS max_micros
FROM releases
