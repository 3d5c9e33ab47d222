-- The score of each pair of players.
SELECT player_id AS player_a, opponent AS player_b,
    count(*) AS game_count,
    count(*) FILTER (points = 1) AS a_wins,
    count(*) FILTER (points = 0) AS b_wins,
    count(*) FILTER (points = 0.5) AS draws,
    last(game_id ORDER BY finished_at, game_id) AS last_game_id,
    last(winner ORDER BY finished_at, game_id) AS last_winner
FROM appearances
WHERE player_id < opponent
GROUP BY ALL
