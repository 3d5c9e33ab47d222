-- The size of every table and view after the replacing loads alone.
WITH last_steps AS (
    SELECT feed, max(snapshot_step) AS step FROM load_outcomes GROUP BY feed
),
moves AS (
    SELECT * FROM delivered_moves
    WHERE passed AND step = (SELECT step FROM last_steps WHERE feed = 'games')
),
profiles AS (
    SELECT * FROM delivered_records
    WHERE passed AND step = (SELECT step FROM last_steps WHERE feed = 'players')
),
seats AS (SELECT DISTINCT game_id, player_id FROM moves),
summary AS (
    SELECT game_id, a.col, z.result = 'win' AND a.player_id = z.player_id AS first_won
    FROM moves AS a JOIN moves AS z USING (game_id)
    WHERE a.n = 1 AND z.result <> ''
)
SELECT 'stage.' || unnest(['game_data', 'player_blobs', 'player_info']) AS relation,
    0::BIGINT AS row_count
UNION ALL SELECT 'prepared.game_data', count(*) FROM moves
UNION ALL SELECT 'prepared.player_info', count(*) FROM profiles
UNION ALL SELECT 'error.game_data', count(*)
    FROM delivered_moves WHERE replace_existing AND NOT passed
UNION ALL SELECT 'error.player_info', count(*)
    FROM delivered_records WHERE replace_existing AND NOT passed
UNION ALL SELECT 'reporting.player_game', count(*) FROM seats
UNION ALL SELECT 'reporting.game_summary', count(*) FROM summary
UNION ALL SELECT 'reporting.player_details', count(*) FROM profiles
UNION ALL SELECT 'reporting.winning_initial_column', count(*)
    FROM (SELECT DISTINCT col FROM summary WHERE first_won)
UNION ALL SELECT 'reporting.nationality_participation', count(*)
    FROM (SELECT DISTINCT nationality FROM seats JOIN profiles USING (player_id))
UNION ALL SELECT 'reporting.single_game_player', count(email_address)
    FROM (SELECT * FROM seats QUALIFY count(*) OVER (PARTITION BY player_id) = 1)
    JOIN summary USING (game_id)
    JOIN profiles USING (player_id)
