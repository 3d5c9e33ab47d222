-- The valid profiles as flat rows. A date counts if it prints back as the text it was read from.
WITH dated AS (
    SELECT *,
        [
            CASE WHEN strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                AND text >= '0001' THEN TRY_CAST(text AS TIMESTAMP) END
            FOR text IN [details ->> '$.dob', details ->> '$.registered']
        ] AS times
    FROM player_details
)
SELECT player_id, nationality, email_address,
    details ->> '$.name.first' AS first_name,
    details ->> '$.name.last' AS last_name,
    details ->> '$.gender' AS gender,
    details ->> '$.location.city' AS city,
    details ->> '$.location.postcode' AS postcode,
    details ->> '$.login.username' AS username,
    times[1] AS born_at,
    times[2] AS registered_at
FROM dated
