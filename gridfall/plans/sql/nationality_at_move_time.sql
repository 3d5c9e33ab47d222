-- Live moves and games under the nationality that was valid at each move.
SELECT played_at::DATE AS play_day, nationality,
    count(*) AS move_count, count(DISTINCT game_id) AS game_count
FROM stream_dedup_moves JOIN player_history USING (player_id)
WHERE valid_from <= played_at AND (valid_to IS NULL OR played_at < valid_to)
GROUP BY ALL
