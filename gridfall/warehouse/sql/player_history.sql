-- Versions, found by listing every player's state after every successful load.
WITH runs AS (
    SELECT *, lag(step) OVER (ORDER BY step) AS previous,
        lead(started_at) OVER (ORDER BY step) AS next_start
    FROM load_outcomes
    WHERE feed = 'players' AND loaded
),
states AS (
    SELECT runs.*, player_id, nationality, email_address
    FROM runs JOIN delivered_records AS r ON r.step BETWEEN snapshot_step AND runs.step
    WHERE passed AND player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY runs.step, player_id
        ORDER BY r.step DESC, realm_id DESC, page_number DESC, place DESC
    ) = 1
),
compared AS (
    SELECT *,
        coalesce(lag(step) OVER own <> previous, true)
            OR lag(nationality) OVER own IS DISTINCT FROM nationality
            OR lag(email_address) OVER own IS DISTINCT FROM email_address AS begins
    FROM states
    WINDOW own AS (PARTITION BY player_id ORDER BY step)
)
SELECT player_id, version_number, nationality, email_address,
    min(started_at) AS valid_from, last(next_start ORDER BY step) AS valid_to
FROM (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY player_id ORDER BY step))::INT AS version_number
    FROM compared
)
GROUP BY ALL
