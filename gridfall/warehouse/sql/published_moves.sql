-- The prepared moves after all scheduled loads.
SELECT game_id, player_id, n AS move_number, col AS grid_column, result, create_timestamp, load_id
FROM delivered_moves
WHERE passed AND in_force
