-- The valid games with exactly one distinct opening and one distinct ending.
WITH moves AS (
    SELECT game_id, player_id, move_number, grid_column, result, min(create_timestamp) AS staged_at
    FROM route_games
    GROUP BY ALL
),
a AS (SELECT * FROM moves WHERE move_number = 1 QUALIFY count(*) OVER (PARTITION BY game_id) = 1),
z AS (SELECT * FROM moves WHERE result <> '' QUALIFY count(*) OVER (PARTITION BY game_id) = 1)
SELECT game_id,
    a.player_id AS first_player,
    other.player_id AS second_player,
    a.grid_column AS initial_column,
    z.move_number AS total_moves,
    z.result,
    if(z.result = 'win', z.player_id, NULL) AS winner,
    CASE winner WHEN first_player THEN second_player WHEN second_player THEN first_player END
        AS loser,
    z.staged_at AS finished_at
FROM a JOIN z USING (game_id) JOIN player_game AS other USING (game_id)
WHERE other.player_id <> a.player_id AND z.player_id IS NOT NULL
