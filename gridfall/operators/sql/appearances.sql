-- Each finished game once for each of its two players.
SELECT *, CASE player_id WHEN winner THEN 1 WHEN loser THEN 0 ELSE 0.5 END::DOUBLE AS points
FROM (
    SELECT *, first_player AS player_id, second_player AS opponent FROM finished_games
    UNION ALL
    SELECT *, second_player, first_player FROM finished_games
)
