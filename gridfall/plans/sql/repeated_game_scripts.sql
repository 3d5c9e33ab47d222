-- The winning games that one pair played at least three times.
SELECT winner, loser, moves,
    count(*) AS game_count,
    (sum(count(*)) OVER (PARTITION BY winner, loser))::BIGINT AS pair_wins,
    min(finished_at) AS first_at,
    max(finished_at) AS last_at
FROM replay_boards JOIN finished_games USING (game_id)
WHERE verdict = 'legal' AND result = 'win'
GROUP BY winner, loser, moves
QUALIFY count(*) >= 3
