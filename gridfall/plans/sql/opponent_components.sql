-- Connected pools: the least id spreads along shared games until nothing changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.player_id AS source, b.player_id AS target
    FROM player_game AS a JOIN player_game AS b USING (game_id)
    WHERE a.player_id <> b.player_id
),
labels (player_id, label) USING KEY (player_id) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(changed.label)
    FROM labels AS changed
    JOIN links ON source = changed.player_id
    JOIN recurring.labels AS known ON known.player_id = target
    WHERE changed.label < known.label
    GROUP BY target
)
SELECT player_id, label AS pool_id, count(*) OVER (PARTITION BY label) AS pool_size FROM labels
