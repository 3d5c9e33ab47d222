-- Games and players per day, and players over the seven days up to it.
WITH seats AS (
    SELECT *, min(day) OVER (PARTITION BY player_id) AS first_day
    FROM (SELECT DISTINCT game_id, player_id, create_timestamp::DATE AS day FROM route_games)
)
SELECT activity_day,
    count(DISTINCT game_id) FILTER (day = activity_day) AS game_count,
    count(DISTINCT player_id) FILTER (day = activity_day) AS active_players,
    count(DISTINCT player_id) FILTER (first_day = activity_day) AS new_players,
    count(DISTINCT player_id) AS active_players_7d
FROM (SELECT DISTINCT day AS activity_day FROM seats)
JOIN seats ON day BETWEEN activity_day - 6 AND activity_day
GROUP BY activity_day
