-- Each scheduled load of each feed, its place in the schedule and whether it succeeds.
-- `snapshot_step` is the last successful replacing load up to it, or 0.
WITH runs AS (SELECT *, row_number() OVER (ORDER BY started_at, load_id) AS step FROM load_runs),
outcomes AS (
    SELECT *, 'games' AS feed,
        load_id IN (SELECT load_id FROM move_lines)
            AND load_id NOT IN (SELECT load_id FROM parsed_lines WHERE malformed_line IS NOT NULL)
            AS loaded
    FROM runs
    UNION ALL
    SELECT *, 'players',
        load_id IN (SELECT load_id FROM player_pages)
            AND load_id NOT IN (SELECT load_id FROM read_paged_json WHERE state NOT IN ('data', 'end'))
    FROM runs
)
SELECT *,
    max(if(loaded AND replace_existing, step, 0)) OVER (PARTITION BY feed ORDER BY step)
        AS snapshot_step,
    step >= max(if(loaded AND replace_existing, step, 0)) OVER (PARTITION BY feed) AS in_force
FROM outcomes
