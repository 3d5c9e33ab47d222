-- The reachable players with one game, once per summary row and profile.
SELECT player_id, game_id, email_address, nationality,
    CASE player_id WHEN winner THEN 'won' WHEN loser THEN 'lost' ELSE 'drew' END AS player_outcome
FROM (SELECT * FROM player_game QUALIFY count(*) OVER (PARTITION BY player_id) = 1)
JOIN game_summary USING (game_id)
JOIN player_details USING (player_id)
WHERE email_address IS NOT NULL
