-- The share of bad messages in each sliding hour.
SELECT time_bucket(INTERVAL 15 MINUTE, played_at) - INTERVAL (15 * back) MINUTE AS window_start,
    count(*) AS message_count,
    count(*) FILTER (bad OR game_id IS NULL) AS bad_count,
    ((20000 * bad_count + message_count) // (2 * message_count) * 0.01)::DECIMAL(5, 2) AS bad_percent
FROM timely_messages, range(4) AS quarters(back)
GROUP BY 1
