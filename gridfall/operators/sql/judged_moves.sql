-- Staged moves and those of each load's files, with the verdict on their game within that load.
SELECT *,
    game_id IS NOT NULL AND NOT bool_or(bad) OVER game AND count(DISTINCT player_id) OVER game = 2
        AS passed
FROM checked_moves
WHERE feed <> 'live'
WINDOW game AS (PARTITION BY feed, load_id, game_id)
