-- Messages and games per day of arrival and band of delay.
SELECT received_at::DATE AS received_day,
    CASE
        WHEN played_at IS NULL THEN 'unknown'
        WHEN received_at < played_at THEN 'clock_ahead'
        WHEN received_at <= played_at + INTERVAL 1 MINUTE THEN 'within_minute'
        WHEN received_at <= played_at + INTERVAL 1 HOUR THEN 'within_hour'
        WHEN received_at <= played_at + INTERVAL 24 HOUR THEN 'within_day'
        ELSE 'later'
    END AS delay_band,
    count(*) AS message_count,
    count(DISTINCT game_id) AS game_count
FROM live_moves
GROUP BY ALL
