-- The archived lines of the move files as five fields, or whole where the field count is wrong.
WITH lines AS (
    SELECT load_id, file_id,
        if(ends_with(line, chr(13)), line[:-2], line) AS text,
        CASE WHEN len(string_split(text, ',')) = 5 THEN string_split(text, ',') END AS fields
    FROM move_lines
    WHERE line_number <> 1
)
SELECT load_id, file_id,
    nullif(fields[1], '\N') AS game_id,
    nullif(fields[2], '\N') AS player_id,
    nullif(fields[3], '\N') AS move_number,
    nullif(fields[4], '\N') AS grid_column,
    nullif(fields[5], '\N') AS result,
    CASE WHEN fields IS NULL THEN text END AS malformed_line
FROM lines
WHERE text <> ''
