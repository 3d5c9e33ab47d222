-- The games per outcome and length, with cumulative shares.
WITH lengths AS (
    SELECT
        CASE winner WHEN first_player THEN 'first_win' WHEN second_player THEN 'second_win'
            ELSE 'draw' END AS outcome,
        total_moves,
        count(*) AS game_count
    FROM finished_games
    WHERE total_moves IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *,
        (sum(game_count) OVER (PARTITION BY outcome ORDER BY total_moves))::BIGINT AS part,
        (sum(game_count) OVER (PARTITION BY outcome))::BIGINT AS whole
    FROM lengths
)
SELECT * EXCLUDE (part, whole),
    ((20000 * part + whole) // (2 * whole) * 0.01)::DECIMAL(5, 2) AS cumulative_percent
FROM running
