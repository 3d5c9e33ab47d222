-- Each player's career.
WITH favourites AS (
    SELECT first_player AS player_id, initial_column AS favourite_opening
    FROM finished_games
    WHERE initial_column IS NOT NULL
    GROUP BY first_player, initial_column
    QUALIFY row_number() OVER (PARTITION BY first_player ORDER BY count(*) DESC, initial_column) = 1
)
SELECT player_id,
    count(*) AS game_count,
    count(*) FILTER (points = 1) AS wins,
    count(*) FILTER (points = 0) AS losses,
    count(*) FILTER (points = 0.5) AS draws,
    count(DISTINCT opponent) AS opponent_count,
    favourite_opening,
    min(finished_at) AS first_game_at,
    max(finished_at) AS last_game_at
FROM appearances LEFT JOIN favourites USING (player_id)
GROUP BY ALL
