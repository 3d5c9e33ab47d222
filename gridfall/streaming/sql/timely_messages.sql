-- The live messages whose two times are at most an hour apart.
SELECT * FROM checked_moves
WHERE feed = 'live'
    AND played_at BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
