-- The stored pages of each source by state, with zeros for the states that don't occur.
WITH pages AS (
    SELECT 'staged' AS source, player_blob AS body FROM player_blobs
    UNION ALL SELECT 'service', body FROM player_pages WHERE http_status < 400
),
judged AS (
    SELECT source,
        CASE WHEN json_valid(body) THEN json_array_length(body) END AS records,
        CASE
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
            WHEN records = 0 THEN 'empty'
            ELSE 'data'
        END AS state
    FROM pages
)
SELECT source, state,
    count(judged.source) AS page_count,
    coalesce(sum(records), 0)::BIGINT AS record_count,
    state IN ('invalid_json', 'not_array') AND page_count > 0 AS warning
FROM (VALUES ('staged'), ('service')) AS sources (source)
CROSS JOIN (VALUES ('invalid_json'), ('not_array'), ('empty'), ('data')) AS states (state)
LEFT JOIN judged USING (source, state)
GROUP BY source, state
