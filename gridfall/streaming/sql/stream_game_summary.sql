-- The opening moves with the concluding moves of the following hour.
SELECT game_id,
    a.player_id AS initial_player, a.grid_column AS initial_column, a.played_at AS opened_at,
    z.player_id AS concluding_player, z.result, z.played_at AS concluded_at
FROM stream_dedup_moves AS a JOIN stream_dedup_moves AS z USING (game_id)
WHERE regexp_full_match(a.move_number, '0*1') AND z.result IN ('win', 'draw')
    AND z.played_at BETWEEN a.played_at AND a.played_at + INTERVAL 1 HOUR
