-- The games whose sorted rows differ before and after each successful snapshot.
WITH snapshots AS (
    SELECT load_id, step, lag(step, 1, 0) OVER (ORDER BY step) AS previous
    FROM load_outcomes
    WHERE feed = 'games' AND loaded AND replace_existing
),
sides AS (
    SELECT snapshots.load_id, game_id, m.step = snapshots.step AS is_after,
        json_array(player_id, n, col, result)::VARCHAR AS move
    FROM snapshots JOIN delivered_moves AS m ON m.step BETWEEN previous AND snapshots.step
    WHERE passed
)
SELECT load_id, game_id,
    CASE WHEN bool_and(is_after) THEN 'added' WHEN bool_or(is_after) THEN 'changed'
        ELSE 'removed' END AS change_type,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after
FROM sides
GROUP BY load_id, game_id
HAVING list(move ORDER BY move) FILTER (is_after)
    IS DISTINCT FROM list(move ORDER BY move) FILTER (NOT is_after)
