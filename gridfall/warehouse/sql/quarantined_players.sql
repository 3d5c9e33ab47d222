-- The rejected records of all successful loads.
SELECT player_id, detail_keys, details, create_timestamp FROM delivered_records WHERE NOT passed
