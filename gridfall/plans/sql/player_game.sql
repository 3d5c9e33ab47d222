-- Who took part in which valid game.
SELECT DISTINCT game_id, player_id FROM route_games
