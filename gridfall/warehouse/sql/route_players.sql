-- The staged records in their layers.
SELECT if(passed, 'prepared', 'error') AS layer, player_id, detail_keys, details, create_timestamp
FROM judged_records
WHERE feed = 'staged'
