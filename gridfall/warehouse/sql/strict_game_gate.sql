-- Each archived load under the strict rules.
WITH loads AS (
    SELECT load_id,
        count(passed) AS total,
        count(*) FILTER (passed) AS passing,
        count(*) FILTER (NOT passed AND game_id IS NOT NULL) AS failing,
        CASE
            WHEN count(malformed_line) > 0 THEN 'malformed'
            WHEN bool_or(
                regexp_full_match(move_number, '[0-9]*') AND n IS NULL
                OR regexp_full_match(grid_column, '[0-9]*') AND col IS NULL
            ) THEN 'uncastable'
            WHEN count(passed) > count(game_id) AND (
                bool_or(bad) FILTER (game_id IS NULL)
                OR count(DISTINCT player_id) FILTER (game_id IS NULL) <> 2
            ) THEN 'all_rejected'
            ELSE 'checked'
        END AS outcome
    FROM (SELECT DISTINCT load_id FROM move_lines) LEFT JOIN judged_moves USING (load_id)
    GROUP BY load_id
)
SELECT load_id, outcome,
    CASE outcome WHEN 'all_rejected' THEN 0 WHEN 'checked' THEN if(failing = 0, total, passing) END
        AS passed_rows,
    total - passed_rows AS rejected_rows
FROM loads
