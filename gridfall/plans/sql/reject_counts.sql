-- Rows staged, passed and rejected per feed.
SELECT *, staged_rows - passed_rows AS rejected_rows, rejected_rows > 0 AS warning
FROM (
    SELECT 'games' AS feed, count(*) AS staged_rows,
        count(*) FILTER (passed_data_quality_check) AS passed_rows
    FROM mark_game_quality
    UNION ALL
    SELECT 'players', count(*), count(*) FILTER (passed_data_quality_check) FROM debatch_players
)
