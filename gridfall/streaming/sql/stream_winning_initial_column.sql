-- The opening column report once every move has arrived.
SELECT * EXCLUDE (sort_position) FROM winning_initial_column
