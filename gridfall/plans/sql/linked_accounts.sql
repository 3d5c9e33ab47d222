-- People: the least id spreads along shared contacts until nothing changes.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT player_id, path,
        translate(
            trim(details ->> path, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS contact
    FROM player_details, unnest(['$.email', '$.cell']) AS paths(path)
    WHERE json_type(details, path) = 'VARCHAR'
),
links AS (
    SELECT a.player_id AS source, b.player_id AS target
    FROM contacts AS a JOIN contacts AS b USING (path, contact)
    WHERE contact <> '' AND a.player_id <> b.player_id
),
labels (player_id, label) USING KEY (player_id) AS (
    SELECT DISTINCT player_id, player_id FROM player_details WHERE player_id IS NOT NULL
    UNION ALL
    SELECT target, min(changed.label)
    FROM labels AS changed
    JOIN links ON source = changed.player_id
    JOIN recurring.labels AS known ON known.player_id = target
    WHERE changed.label < known.label
    GROUP BY target
)
SELECT player_id, label AS person_id, count(*) OVER (PARTITION BY label) AS account_count FROM labels
