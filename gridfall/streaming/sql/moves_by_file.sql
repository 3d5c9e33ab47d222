-- The passing moves when each file is judged as a load of its own.
SELECT load_id, file_id, game_id, player_id, n AS move_number, col AS grid_column, result
FROM checked_moves
WHERE feed = 'files'
WINDOW file AS (PARTITION BY load_id, file_id), game AS (PARTITION BY load_id, file_id, game_id)
QUALIFY count(malformed_line) OVER file = 0 AND game_id IS NOT NULL
    AND NOT bool_or(bad) OVER game AND count(DISTINCT player_id) OVER game = 2
