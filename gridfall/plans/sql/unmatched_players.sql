-- The players who have either games or valid profiles, but not both.
SELECT player_id,
    CASE WHEN games IS NULL THEN 'no_games' WHEN rejects > 0 THEN 'profile_rejected'
        ELSE 'no_profile' END AS status,
    coalesce(games, 0) AS game_count,
    coalesce(profiles, 0) AS profile_count,
    coalesce(rejects, 0) AS rejected_count
FROM (SELECT player_id, count(*) AS games FROM player_game GROUP BY player_id)
FULL JOIN (
    SELECT player_id, count(*) FILTER (layer = 'prepared') AS profiles,
        count(*) FILTER (layer = 'error') AS rejects
    FROM route_players
    GROUP BY player_id
) USING (player_id)
WHERE player_id IS NOT NULL AND (game_count = 0) <> (profile_count = 0)
