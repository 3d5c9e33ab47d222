-- The prepared profiles after all scheduled loads.
SELECT player_id, nationality, email_address, details, create_timestamp
FROM delivered_records
WHERE passed AND in_force
