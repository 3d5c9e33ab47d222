-- The outcomes after each sequence of up to six first moves.
SELECT *,
    (row_number() OVER (PARTITION BY left(opening, depth - 1) ORDER BY game_count DESC, opening))::INT
        AS popularity_rank
FROM (
    SELECT left(moves, move_number) AS opening, move_number AS depth,
        count(*) AS game_count,
        count(*) FILTER (victor = 'x') AS first_wins,
        count(*) FILTER (victor = 'o') AS second_wins,
        count(*) FILTER (victor IS NULL) AS draws
    FROM legal_moves
    WHERE move_number <= 6
    GROUP BY ALL
)
