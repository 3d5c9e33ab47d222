-- The opening columns of the games that the first player won.
SELECT initial_column,
    count(*) AS initial_column_game_count,
    (sum(count(*)) OVER ())::BIGINT AS total_game_count,
    ((20000 * count(*) + total_game_count) // (2 * total_game_count) * 0.01)::DECIMAL(5, 2)
        AS percent_of_total,
    (row_number() OVER (ORDER BY count(*) DESC, initial_column NULLS LAST))::INT AS sort_position
FROM game_summary
WHERE winner = initial_player
GROUP BY initial_column
