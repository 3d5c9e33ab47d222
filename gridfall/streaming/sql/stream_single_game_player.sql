-- The mailing audience once every move has arrived.
SELECT DISTINCT * FROM single_game_player
