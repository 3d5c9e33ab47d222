-- Every staged move with its game's verdict.
SELECT game_id, player_id, move_number, grid_column, result, create_timestamp,
    passed AS passed_data_quality_check
FROM judged_moves
WHERE feed = 'staged'
