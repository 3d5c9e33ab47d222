-- The distinct moves of games that fail in a load but pass across the loads in force.
SELECT game_id, player_id, n AS move_number, col AS grid_column, result,
    min(create_timestamp) AS create_timestamp
FROM delivered_moves
WHERE in_force AND game_id IN (
    SELECT game_id FROM delivered_moves WHERE in_force
    GROUP BY game_id
    HAVING NOT bool_and(passed) AND NOT bool_or(bad) AND count(DISTINCT player_id) = 2
)
GROUP BY ALL
