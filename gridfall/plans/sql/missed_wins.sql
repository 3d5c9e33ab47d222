-- Each player's overlooked wins and threats, found by trying both discs in every open cell.
WITH trials AS (
    SELECT board_before, tried, list((c - 1) % 4 + 1) AS completing
    FROM (SELECT DISTINCT board_before FROM legal_moves),
        range(1, 17) AS cells(c), unnest(['x', 'o']) AS discs(tried), (SELECT * FROM grid_lines)
    WHERE board_before[c] = '.' AND (c <= 4 OR board_before[c - 4] <> '.')
        AND left(board_before, c - 1) || tried || substr(board_before, c + 1)
            LIKE replace(pattern, '#', tried)
    GROUP BY ALL
),
choices AS (
    SELECT player_id, grid_column, own.completing AS wins,
        CASE WHEN own.completing IS NULL THEN other.completing END AS threats
    FROM legal_moves AS m
    LEFT JOIN trials AS own ON own.board_before = m.board_before AND own.tried = disc
    LEFT JOIN trials AS other ON other.board_before = m.board_before AND other.tried <> disc
)
SELECT player_id,
    count(*) AS move_count,
    count(wins) AS win_chances,
    count(*) FILTER (NOT list_contains(wins, grid_column)) AS wins_missed,
    count(threats) AS threats_faced,
    count(*) FILTER (NOT list_contains(threats, grid_column)) AS blocks_missed
FROM choices
GROUP BY player_id
