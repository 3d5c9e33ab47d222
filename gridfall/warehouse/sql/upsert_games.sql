-- Each game's rows from the last delivery in which it passed.
SELECT * EXCLUDE (step)
FROM (
    SELECT *, 0 AS step FROM route_games
    UNION ALL
    SELECT game_id, player_id, n, col, result, create_timestamp, step FROM delivered_moves WHERE passed
)
QUALIFY step = max(step) OVER (PARTITION BY game_id)
