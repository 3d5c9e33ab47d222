-- The records of the staged pages and of each load's data pages. Of repeated keys the last counts.
WITH pages AS (
    SELECT 'staged' AS feed, player_blob AS body, create_timestamp FROM player_blobs
    UNION ALL BY NAME SELECT 'service' AS feed, * FROM read_paged_json WHERE state = 'data'
),
arrays AS (
    SELECT * EXCLUDE (body),
        CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM pages
),
records AS (
    SELECT * EXCLUDE (elements),
        coalesce(unnest(elements), 'null'::JSON) AS envelope,
        generate_subscripts(elements, 1) AS place
    FROM arrays
),
opened AS (
    SELECT *,
        (SELECT arg_max(coalesce(value, 'null'), id) FROM json_each(envelope) WHERE key = 'id')
            ->> '$' AS player_id,
        (SELECT arg_max(coalesce(value, 'null'), id) FROM json_each(envelope) WHERE key = 'data')
            AS profile
    FROM records
)
SELECT *,
    profile IS NOT NULL AS passed,
    coalesce(profile, envelope)::VARCHAR AS details,
    CASE WHEN json_type(details) = 'OBJECT'
        THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(details))), ','), '')
    END AS detail_keys,
    (SELECT arg_max(coalesce(value, 'null'), id) FROM json_each(profile) WHERE key = 'nat')
        ->> '$' AS nationality,
    (SELECT arg_max(coalesce(value, 'null'), id) FROM json_each(profile) WHERE key = 'email')
        ->> '$' AS email_address
FROM opened
