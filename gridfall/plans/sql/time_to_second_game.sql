-- The Kaplan-Meier estimate of still having one game, by that game's outcome and the days since.
WITH careers AS (
    SELECT finished_at,
        CASE player_id WHEN winner THEN 'won' WHEN loser THEN 'lost' ELSE 'drew' END AS first_outcome,
        lead(finished_at) OVER career AS second_at
    FROM (SELECT *, unnest([first_player, second_player]) AS player_id FROM finished_games)
    WINDOW career AS (PARTITION BY player_id ORDER BY finished_at, game_id)
    QUALIFY row_number() OVER career = 1
),
waits AS (
    SELECT *, coalesce(second_at, (SELECT max(finished_at) FROM finished_games)) AS ended_at
    FROM careers
),
days AS (
    SELECT first_outcome,
        ((epoch_us(ended_at) - epoch_us(finished_at)) // 86400000000)::INT AS wait_days,
        count(second_at) AS returned,
        count(*) - count(second_at) AS censored
    FROM waits
    GROUP BY ALL
),
risks AS (
    SELECT *,
        sum(returned + censored) OVER (PARTITION BY first_outcome ORDER BY wait_days DESC)::BIGINT
            AS at_risk
    FROM days
)
SELECT first_outcome, wait_days, at_risk, returned, censored,
    product(1 - returned / at_risk) OVER (PARTITION BY first_outcome ORDER BY wait_days)
        AS waiting_share
FROM risks
