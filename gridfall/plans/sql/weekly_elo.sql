-- Elo ratings, carried for all players from each week with games to the next.
WITH RECURSIVE results AS (
    SELECT *, date_trunc('week', finished_at)::DATE AS week, dense_rank() OVER (ORDER BY week) AS step
    FROM appearances
),
ratings AS (
    SELECT DISTINCT 0::BIGINT AS step, player_id, NULL::DATE AS week_start, 0::BIGINT AS game_count,
        1500::DOUBLE AS rating
    FROM results
    UNION ALL
    SELECT own.step + 1, own.player_id, min(week), count(week),
        own.rating + coalesce(
            least(32, 700 / count(week))
                * sum(points - 1 / (1 + pow(10, (other.rating - own.rating) / 400))),
            0
        )
    FROM ratings AS own
    LEFT JOIN results ON results.player_id = own.player_id AND results.step = own.step + 1
    LEFT JOIN ratings AS other ON other.player_id = opponent
    WHERE own.step < (SELECT max(step) FROM results)
    GROUP BY own.step, own.player_id, own.rating
)
SELECT * EXCLUDE (step) FROM ratings WHERE game_count > 0
