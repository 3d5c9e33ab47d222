-- Each identified game's verdict.
SELECT game_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
    count(DISTINCT player_id) AS player_count, passed AS passed_data_quality_check
FROM judged_moves
WHERE feed = 'staged' AND game_id IS NOT NULL
GROUP BY ALL
