-- Each player's last valid record among the loads in force.
SELECT player_id, nationality, email_address, details, create_timestamp AS updated_at
FROM delivered_records
WHERE passed AND in_force AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id ORDER BY step DESC, realm_id DESC, page_number DESC, place DESC
) = 1
