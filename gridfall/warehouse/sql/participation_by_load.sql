-- The nationality report over the prepared tables as each run leaves them.
WITH seats AS (
    SELECT DISTINCT run.load_id, game_id, player_id
    FROM load_outcomes AS run JOIN delivered_moves AS m ON m.step BETWEEN snapshot_step AND run.step
    WHERE run.feed = 'games' AND passed
),
profiles AS (
    SELECT DISTINCT run.load_id, player_id, nationality
    FROM load_outcomes AS run JOIN delivered_records AS r ON r.step BETWEEN snapshot_step AND run.step
    WHERE run.feed = 'players' AND passed
)
SELECT load_id, nationality, count(DISTINCT game_id) AS game_count
FROM seats JOIN profiles USING (load_id, player_id)
GROUP BY ALL
