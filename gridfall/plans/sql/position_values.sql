-- Minimax over the played moves, one disc count at a time.
WITH RECURSIVE steps AS (
    SELECT DISTINCT board_before, grid_column, board, move_number, if(disc = 'x', 1, -1) AS side
    FROM legal_moves
),
solved AS (
    SELECT DISTINCT 16 AS level, board, 0 AS known_moves,
        CASE victor WHEN 'x' THEN 1 WHEN 'o' THEN -1 ELSE 0 END AS board_value,
        NULL::INT AS best_column
    FROM legal_moves
    WHERE move_number = last_move
    UNION ALL (
        SELECT level - 1, board, known_moves, board_value, best_column FROM solved WHERE level > 0
        UNION ALL
        SELECT level - 1, board_before, count(*)::INT,
            side * max(side * board_value),
            first(grid_column ORDER BY side * board_value DESC, grid_column)
        FROM solved JOIN steps USING (board)
        WHERE move_number = level
        GROUP BY level, board_before, side
    )
)
SELECT * EXCLUDE (level) FROM solved WHERE level = 0
