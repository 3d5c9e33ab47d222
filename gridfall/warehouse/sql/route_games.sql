-- The typed moves of the staged games that pass.
SELECT game_id, player_id, n AS move_number, col AS grid_column, result, create_timestamp
FROM judged_moves
WHERE feed = 'staged' AND passed
