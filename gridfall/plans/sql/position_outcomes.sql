-- The outcomes from each board or its mirror image.
SELECT
    least(board, reverse(board[13:16] || board[9:12] || board[5:8] || board[1:4])) AS board,
    move_number AS disc_count,
    count(*) AS game_count,
    count(*) FILTER (victor = 'x') AS first_wins,
    count(*) FILTER (victor = 'o') AS second_wins,
    count(*) FILTER (victor IS NULL) AS draws
FROM legal_moves
GROUP BY 1, 2
