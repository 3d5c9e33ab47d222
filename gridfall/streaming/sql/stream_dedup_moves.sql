-- Each timely move once.
SELECT DISTINCT game_id, player_id, move_number, grid_column, result, played_at FROM timely_messages
