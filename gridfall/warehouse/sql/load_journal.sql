-- The sizes of each feed's tables after each load.
WITH delivered AS (
    SELECT 'games' AS feed, step, passed FROM delivered_moves
    UNION ALL
    SELECT 'players', step, passed FROM delivered_records
)
SELECT load_id, run.feed, if(loaded, 'loaded', 'failed') AS status,
    count(*) FILTER (passed AND delivered.step >= snapshot_step) AS prepared_rows,
    count(*) FILTER (NOT passed) AS error_rows
FROM load_outcomes AS run
LEFT JOIN delivered ON delivered.feed = run.feed AND delivered.step <= run.step
GROUP BY ALL
