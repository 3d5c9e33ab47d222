-- The games in which each nationality took part.
SELECT nationality, count(*) AS game_count,
    (row_number() OVER (ORDER BY nationality NULLS LAST))::INT AS sort_position
FROM (SELECT DISTINCT nationality, game_id FROM route_games JOIN player_details USING (player_id))
GROUP BY nationality
