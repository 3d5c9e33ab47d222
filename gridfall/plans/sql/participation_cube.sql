-- Distinct players and games for every subset of the three dimensions.
SELECT grouping(nationality, gender, birth_decade)::INT AS rolled_up,
    nationality, gender, birth_decade,
    count(DISTINCT player_id) AS player_count,
    count(DISTINCT game_id) AS game_count
FROM player_game
JOIN (SELECT *, (year(born_at) // 10 * 10)::INT AS birth_decade FROM flatten_profiles) USING (player_id)
GROUP BY CUBE (nationality, gender, birth_decade)
HAVING count(*) > 0
