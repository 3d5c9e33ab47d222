-- Live games per day and nationality.
SELECT played_at::DATE AS play_day, nationality, count(DISTINCT game_id) AS game_count
FROM timely_messages JOIN player_details USING (player_id)
WHERE game_id IS NOT NULL
GROUP BY ALL
