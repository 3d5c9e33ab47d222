-- The first player's win rate per opening column, with its Wilson interval.
WITH rates AS (
    SELECT initial_column,
        count(*) AS game_count,
        count(*) FILTER (winner = first_player) AS first_wins,
        count(*) FILTER (winner = second_player) AS second_wins,
        count(*) FILTER (result = 'draw') AS draws,
        first_wins / game_count AS win_rate,
        pow(1.96, 2) / game_count AS k,
        sqrt(k * win_rate * (1 - win_rate) + k * k / 4) AS margin
    FROM finished_games
    GROUP BY initial_column
)
SELECT * EXCLUDE (k, margin),
    if(first_wins = 0, 0, (win_rate + k / 2 - margin) / (1 + k)) AS rate_low,
    if(first_wins = game_count, 1, (win_rate + k / 2 + margin) / (1 + k)) AS rate_high
FROM rates
