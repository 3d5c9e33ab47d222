-- Bradley-Terry strengths after twenty iterations.
WITH RECURSIVE strengths AS (
    SELECT 0 AS step, player_id, count(*) AS game_count, sum(points) AS points, 1::DOUBLE AS strength
    FROM appearances
    GROUP BY player_id
    UNION ALL
    SELECT own.step + 1, own.player_id, own.game_count, own.points,
        (own.points + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM appearances
    JOIN strengths AS own USING (player_id)
    JOIN strengths AS other ON other.player_id = opponent
    WHERE own.step < 20
    GROUP BY own.step, own.player_id, own.game_count, own.points, own.strength
)
SELECT * EXCLUDE (step) FROM strengths WHERE step = 20
