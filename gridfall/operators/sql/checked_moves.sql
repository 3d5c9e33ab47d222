-- The rows of all three move feeds with their numbers read and the row rules applied.
WITH feeds AS (
    SELECT 'staged' AS feed, * FROM game_moves
    UNION ALL BY NAME SELECT 'files' AS feed, * FROM parsed_lines
    UNION ALL BY NAME SELECT 'live' AS feed, * FROM live_moves
),
numbered AS (
    SELECT *,
        CASE WHEN regexp_full_match(move_number, '[0-9]+') THEN TRY_CAST(move_number AS INT) END AS n,
        CASE WHEN regexp_full_match(grid_column, '[0-9]+') THEN TRY_CAST(grid_column AS INT) END AS col
    FROM feeds
)
SELECT *,
    move_number IS NOT NULL AND n IS NULL AS bad_number,
    grid_column IS NOT NULL AND col IS NULL AS bad_column,
    coalesce(col > 4, false) AS off_grid,
    coalesce(result NOT IN ('', 'win', 'draw'), false) AS bad_result,
    bad_number OR bad_column OR off_grid OR bad_result AS bad
FROM numbered
