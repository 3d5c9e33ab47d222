-- Each distinct move of the well-numbered valid games, with the board after it.
WITH moves AS (SELECT DISTINCT game_id, player_id, move_number, grid_column, result FROM route_games),
sound AS (
    SELECT game_id
    FROM (SELECT *, lag(player_id) OVER (PARTITION BY game_id ORDER BY move_number) AS prior FROM moves)
    GROUP BY game_id
    HAVING min(move_number) = 1
        AND max(move_number) = count(*)
        AND count(DISTINCT move_number) = count(*)
        AND count(player_id) = count(*)
        AND count(*) FILTER (grid_column >= 1) = count(*)
        AND count(*) FILTER (prior = player_id) = 0
),
placed AS (
    SELECT *,
        if(move_number % 2 = 1, 'x', 'o') AS disc,
        4 * (row_number() OVER (PARTITION BY game_id, grid_column ORDER BY move_number) - 1)
            + grid_column AS cell
    FROM moves SEMI JOIN sound USING (game_id)
),
stacked AS (
    SELECT *, list(cell) OVER so_far AS cells, list(disc) OVER so_far AS discs
    FROM placed
    WINDOW so_far AS (PARTITION BY game_id ORDER BY move_number ROWS 16 PRECEDING)
),
drawn AS (
    SELECT * EXCLUDE (cells, discs),
        array_to_string([coalesce(discs[list_position(cells, c)], '.') FOR c IN range(1, 17)], '')
            AS board
    FROM stacked
)
SELECT *,
    lag(board, 1, repeat('.', 16)) OVER (PARTITION BY game_id ORDER BY move_number) AS board_before,
    max(move_number) OVER (PARTITION BY game_id) AS last_move,
    EXISTS (SELECT 1 FROM grid_lines WHERE board LIKE replace(pattern, '#', disc)) AS has_line
FROM drawn
