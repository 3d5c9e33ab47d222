-- The judged rows of the successful game loads.
SELECT judged_moves.* REPLACE (started_at AS create_timestamp), step, replace_existing, in_force
FROM judged_moves JOIN load_outcomes USING (load_id)
WHERE load_outcomes.feed = 'games' AND loaded
