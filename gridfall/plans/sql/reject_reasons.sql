-- How often each failing game breaks each rule.
SELECT game_id,
    count(*) AS row_count,
    count(*) FILTER (bad_number) AS bad_move_numbers,
    count(*) FILTER (bad_column) AS bad_columns,
    count(*) FILTER (off_grid) AS off_grid_columns,
    count(*) FILTER (bad_result) AS bad_results,
    count(DISTINCT player_id) AS player_count
FROM judged_moves
WHERE feed = 'staged' AND NOT passed
GROUP BY game_id
