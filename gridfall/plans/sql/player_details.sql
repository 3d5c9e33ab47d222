-- The valid staged profiles with their contact columns.
SELECT player_id, nationality, email_address, details
FROM judged_records
WHERE feed = 'staged' AND passed
