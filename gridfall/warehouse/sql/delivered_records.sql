-- The judged records of the successful player loads.
SELECT judged_records.* REPLACE (started_at AS create_timestamp), step, replace_existing, in_force
FROM judged_records JOIN load_outcomes USING (load_id)
WHERE load_outcomes.feed = 'players' AND loaded
