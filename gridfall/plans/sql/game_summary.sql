-- Every pairing of an opening and a concluding row of a valid game.
SELECT game_id,
    z.move_number AS total_moves,
    a.player_id AS initial_player,
    z.player_id AS concluding_player,
    a.grid_column AS initial_column,
    z.grid_column AS concluding_column,
    z.result,
    if(z.result = 'win', z.player_id, NULL) AS winner,
    CASE winner WHEN one THEN other WHEN other THEN one END AS loser
FROM (SELECT * FROM route_games WHERE move_number = 1) AS a
JOIN (SELECT * FROM route_games WHERE result IN ('win', 'draw')) AS z USING (game_id)
JOIN (
    SELECT game_id, min(player_id) AS one, max(player_id) AS other FROM route_games GROUP BY game_id
) USING (game_id)
