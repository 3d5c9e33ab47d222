-- The ten players with most wins per nationality.
SELECT nationality,
    (row_number() OVER (PARTITION BY nationality ORDER BY wins DESC, game_count, player_id))::INT
        AS place,
    player_id, wins, game_count
FROM (
    SELECT player_id, count(*) FILTER (points = 1) AS wins, count(*) AS game_count
    FROM appearances
    GROUP BY player_id
)
JOIN (SELECT DISTINCT player_id, nationality FROM player_details) USING (player_id)
WHERE nationality IS NOT NULL
QUALIFY place <= 10
