-- The valid games without a result.
WITH moves AS (
    SELECT *, if(move_number = max(move_number) OVER (PARTITION BY game_id), player_id, NULL) AS last
    FROM route_games
)
SELECT game_id,
    max(move_number) AS last_move_number,
    max(create_timestamp) AS last_seen_at,
    CASE WHEN count(DISTINCT last) = 1
        THEN if(min(last) = min(player_id), max(player_id), min(player_id))
    END AS player_to_move
FROM moves
GROUP BY game_id
HAVING count(*) FILTER (result <> '') = 0
