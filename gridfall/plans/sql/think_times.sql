-- The time from the first report of a move to the first report of the next.
WITH firsts AS (
    SELECT game_id, n, min(played_at) AS played_at
    FROM timely_messages
    WHERE game_id IS NOT NULL
    GROUP BY ALL
)
SELECT later.game_id, later.n AS move_number,
    epoch_us(later.played_at) - epoch_us(earlier.played_at) AS micros
FROM firsts AS later
JOIN firsts AS earlier ON earlier.game_id = later.game_id AND earlier.n = later.n - 1
WHERE later.played_at >= earlier.played_at
