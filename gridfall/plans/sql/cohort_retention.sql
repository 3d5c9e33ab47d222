-- The players of each weekly cohort who are active in each later week.
WITH weeks AS (
    SELECT DISTINCT player_id, date_trunc('week', create_timestamp)::DATE AS week
    FROM route_games
    WHERE player_id IS NOT NULL
),
cohorts AS (
    SELECT player_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY player_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(*) AS active_players,
    ((20000 * count(*) + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
        AS retention_percent
FROM weeks JOIN cohorts USING (player_id)
GROUP BY 1, 2, 3
