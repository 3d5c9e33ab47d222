-- The games of each layer, numeric ids first.
SELECT *,
    row_number() OVER (
        PARTITION BY layer
        ORDER BY
            CASE WHEN regexp_full_match(game_id, '[0-9]{1,18}') THEN game_id::BIGINT END NULLS LAST,
            game_id
    ) AS sort_position
FROM (
    SELECT DISTINCT game_id, if(passed_data_quality_check, 'prepared', 'error') AS layer
    FROM mark_game_quality
    WHERE game_id IS NOT NULL
)
