-- Each valid game's verdict after a replay move by move.
WITH replayed AS (
    SELECT game_id,
        CASE
            WHEN bool_or(cell > 16 OR has_line AND move_number < last_move) THEN 'illegal'
            WHEN bool_or(coalesce(result, '') <> true_result) THEN 'wrong_result'
            WHEN max(true_result) = '' THEN 'unfinished'
            ELSE 'legal'
        END AS finding,
        string_agg(grid_column, '' ORDER BY move_number) AS moves,
        arg_max(board, move_number) AS final_board
    FROM (
        SELECT *,
            CASE WHEN has_line THEN 'win' WHEN move_number = 16 THEN 'draw' ELSE '' END AS true_result
        FROM replayed_moves
    )
    GROUP BY game_id
)
SELECT game_id, coalesce(finding, 'broken') AS verdict, moves,
    if(finding <> 'illegal', final_board, NULL) AS board
FROM (SELECT DISTINCT game_id FROM route_games) LEFT JOIN replayed USING (game_id)
