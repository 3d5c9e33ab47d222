-- Each player's latest valid record.
SELECT player_id, nationality, email_address, create_timestamp AS updated_at,
    count(*) OVER (PARTITION BY player_id) AS record_count
FROM judged_records
WHERE feed = 'staged' AND passed AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id
    ORDER BY create_timestamp DESC, nationality DESC NULLS LAST, email_address DESC NULLS LAST
) = 1
