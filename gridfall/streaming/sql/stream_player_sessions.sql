-- Each player's moves, cut at pauses of more than half an hour.
WITH gaps AS (
    SELECT *, played_at > lag(played_at) OVER own + INTERVAL 30 MINUTE AS begins
    FROM stream_dedup_moves
    WHERE player_id IS NOT NULL
    WINDOW own AS (PARTITION BY player_id ORDER BY played_at)
)
SELECT player_id, min(played_at) AS session_start, max(played_at) AS session_end,
    count(*) AS move_count, count(DISTINCT game_id) AS game_count
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY player_id ORDER BY played_at) AS session
    FROM gaps
)
GROUP BY player_id, session
