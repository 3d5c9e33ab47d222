-- The rejected moves of all successful loads.
SELECT game_id, player_id, move_number, grid_column, result, create_timestamp
FROM delivered_moves
WHERE NOT passed
