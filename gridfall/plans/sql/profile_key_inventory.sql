-- The records that have each key path with each type.
WITH RECURSIVE nodes AS (
    SELECT row_number() OVER () AS record, NULL::VARCHAR AS key_path, details::JSON AS node
    FROM debatch_players
    UNION ALL
    SELECT record, concat_ws('.', key_path, member.key), coalesce(member.value, 'null')
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
)
SELECT key_path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node))
    END AS json_type,
    count(DISTINCT record) AS record_count
FROM nodes
WHERE key_path IS NOT NULL
GROUP BY ALL
