-- Results by the one nationality of each player.
WITH known AS (
    SELECT player_id, any_value(nationality) AS nationality
    FROM player_details
    GROUP BY player_id
    HAVING count(DISTINCT nationality) = 1
)
SELECT a.nationality AS first_nationality, b.nationality AS second_nationality,
    count(*) AS game_count,
    count(*) FILTER (winner = first_player) AS first_wins,
    count(*) FILTER (winner = second_player) AS second_wins,
    count(*) FILTER (result = 'draw') AS draws
FROM finished_games
LEFT JOIN known AS a ON a.player_id = first_player
LEFT JOIN known AS b ON b.player_id = second_player
GROUP BY ALL
