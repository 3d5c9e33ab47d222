-- Each realm's pages, requested one after the other until one holds no data.
WITH RECURSIVE answers AS (
    SELECT *,
        CASE
            WHEN http_status >= 400 THEN 'http_error'
            WHEN body = '[]' THEN 'end'
            WHEN NOT json_valid(body) THEN 'unreadable'
            WHEN json_type(body) <> 'ARRAY' THEN 'unreadable'
            ELSE 'data'
        END AS state
    FROM player_pages
),
requests AS (
    SELECT DISTINCT load_id, realm_id, 0::BIGINT AS page_number FROM player_pages
    UNION ALL
    SELECT load_id, realm_id, page_number + 1
    FROM requests JOIN answers USING (load_id, realm_id, page_number)
    WHERE state = 'data'
)
SELECT load_id, realm_id, page_number,
    coalesce(answers.state, 'missing') AS state,
    CASE WHEN answers.state = 'data' THEN json_array_length(body)::INT END AS record_count,
    CASE WHEN answers.state = 'data' THEN body END AS body
FROM requests LEFT JOIN answers USING (load_id, realm_id, page_number)
