-- The first single-game player of each normalized address.
SELECT address AS email_address, player_id, game_id, nationality, player_outcome
FROM (
    SELECT *,
        translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM single_game_player
)
WHERE address <> ''
QUALIFY
    row_number() OVER (PARTITION BY address ORDER BY player_id, player_outcome, nationality NULLS LAST) = 1
