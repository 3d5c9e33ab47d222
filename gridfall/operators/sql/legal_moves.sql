-- The moves of legal games, each with its game's sequence and the disc that won, if any.
SELECT replayed_moves.*, moves, max(if(has_line, disc, NULL)) OVER (PARTITION BY game_id) AS victor
FROM replayed_moves JOIN replay_boards USING (game_id)
WHERE verdict = 'legal'
