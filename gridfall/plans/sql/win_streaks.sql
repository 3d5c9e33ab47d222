-- Each player's runs of wins. `streak` is the length of the run that ends with a game.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY finished_at, game_id) AS place
    FROM appearances
),
running AS (
    SELECT *, place - max(if(points = 1, 0, place)) OVER (PARTITION BY player_id ORDER BY place)
        AS streak
    FROM numbered
),
players AS (
    SELECT player_id, max(streak) AS longest_streak, arg_max(streak, place) AS current_streak,
        first(place - streak + 1 ORDER BY streak DESC, place) FILTER (streak > 0) AS place
    FROM running
    GROUP BY player_id
)
SELECT player_id, longest_streak, game_id AS streak_first_game, current_streak
FROM players LEFT JOIN numbered USING (player_id, place)
