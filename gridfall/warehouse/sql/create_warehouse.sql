-- The size of each table and view after one load of the staged feeds.
SELECT layer, relation, if(layer = 'reporting', 'view', 'table') AS kind, row_count
FROM (
    SELECT 'stage', 'game_data', count(*) FROM game_moves
    UNION ALL SELECT 'stage', 'player_blobs', count(*) FROM player_blobs
    UNION ALL SELECT 'stage', 'player_info', count(*) FROM debatch_players
    UNION ALL SELECT 'prepared', 'game_data', count(*) FROM route_games
    UNION ALL SELECT 'prepared', 'player_info', count(*) FROM player_details
    UNION ALL SELECT 'error', if(feed = 'games', 'game_data', 'player_info'), rejected_rows
        FROM reject_counts
    UNION ALL SELECT 'reporting', 'player_game', count(*) FROM player_game
    UNION ALL SELECT 'reporting', 'game_summary', count(*) FROM game_summary
    UNION ALL SELECT 'reporting', 'player_details', count(*) FROM player_details
    UNION ALL SELECT 'reporting', 'winning_initial_column', count(*) FROM winning_initial_column
    UNION ALL SELECT 'reporting', 'nationality_participation', count(*) FROM nationality_participation
    UNION ALL SELECT 'reporting', 'single_game_player', count(*) FROM single_game_player
) AS sizes(layer, relation, row_count)
