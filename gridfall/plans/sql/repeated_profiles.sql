-- The players with several profiles. A document's content is the sorted list of its nodes.
SELECT player_id,
    count(*) AS record_count,
    count(DISTINCT content) AS version_count,
    count(DISTINCT nationality) AS nationality_count,
    count(DISTINCT email_address) AS email_count
FROM (
    SELECT *,
        (SELECT list_sort(list(concat_ws('|', fullkey, type, atom))) FROM json_tree(details))
            AS content
    FROM player_details
    WHERE player_id IS NOT NULL
)
GROUP BY player_id
HAVING count(*) > 1
