-- The games that are stored from several loads.
SELECT game_id,
    count(DISTINCT load_id) AS load_count,
    count(*) AS row_count,
    count(DISTINCT player_id) AS player_count,
    CASE
        WHEN player_count > 2 THEN 'conflict'
        WHEN bool_or(move_number IS NOT NULL AND deliveries > 1) THEN 'resent'
        ELSE 'continued'
    END AS finding
FROM (
    SELECT *, count(DISTINCT load_id) OVER (PARTITION BY game_id, move_number) AS deliveries
    FROM published_moves
)
GROUP BY game_id
HAVING load_count > 1
