-- The values that break each rule.
WITH staged AS (SELECT * FROM checked_moves WHERE feed = 'staged')
SELECT rule, value, count(*) AS row_count, count(DISTINCT game_id) AS game_count,
    min(create_timestamp) AS first_seen_at, max(create_timestamp) AS last_seen_at
FROM (
    SELECT 'bad_move_numbers' AS rule, move_number AS value, * FROM staged WHERE bad_number
    UNION ALL SELECT 'bad_columns', grid_column, * FROM staged WHERE bad_column
    UNION ALL SELECT 'off_grid_columns', grid_column, * FROM staged WHERE off_grid
    UNION ALL SELECT 'bad_results', result, * FROM staged WHERE bad_result
)
GROUP BY rule, value
