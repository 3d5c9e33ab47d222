-- Each game's bursts of moves that hold no result.
WITH gaps AS (
    SELECT *, played_at > lag(played_at) OVER own + INTERVAL 30 MINUTE AS begins
    FROM stream_dedup_moves
    WHERE game_id IS NOT NULL
    WINDOW own AS (PARTITION BY game_id ORDER BY played_at)
)
SELECT game_id, max(played_at) AS stalled_at, count(*) AS move_count
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY game_id ORDER BY played_at) AS burst
    FROM gaps
)
GROUP BY game_id, burst
HAVING count(*) FILTER (result IN ('win', 'draw')) = 0
