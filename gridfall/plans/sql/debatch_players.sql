-- Every staged record with its verdict.
SELECT player_id, envelope::VARCHAR AS details, create_timestamp, passed AS passed_data_quality_check
FROM judged_records
WHERE feed = 'staged'
