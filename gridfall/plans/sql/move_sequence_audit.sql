-- The flaws in the move sequences of valid games.
WITH moves AS (
    SELECT game_id, player_id, move_number, grid_column, result, count(*) AS copies,
        count(move_number) OVER (PARTITION BY game_id, move_number) > 1 AS clashes
    FROM route_games
    GROUP BY game_id, player_id, move_number, grid_column, result
),
compared AS (
    SELECT *, EXISTS (
        SELECT 1 FROM moves AS later
        WHERE later.game_id = moves.game_id AND later.player_id = moves.player_id
            AND later.move_number - 1 = moves.move_number
    ) AS moves_again
    FROM moves
)
SELECT game_id,
    (sum(copies) - count(*))::BIGINT AS repeated_rows,
    count(DISTINCT move_number) FILTER (clashes) AS clashing_numbers,
    coalesce(max(move_number), 0) - count(DISTINCT nullif(move_number, 0)) AS missing_numbers,
    count(DISTINCT move_number) FILTER (moves_again) AS turn_breaks,
    greatest(count(*) FILTER (result <> '') - 1, 0) AS extra_results
FROM compared
GROUP BY game_id
HAVING repeated_rows + clashing_numbers + missing_numbers + turn_breaks + extra_results > 0
