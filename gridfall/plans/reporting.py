"""The six reporting views.

Each view is one Spark SQL statement over named inputs: `moves` (typed), `seats` (aggregates per
game and player), `players` (unwrapped profiles) and `player_details`. The warehouse binds these
names to its prepared tables. The jobs below bind them to the raw feeds and validate games as part
of the aggregation that builds `seats`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.moves import GRID_WIDTH, cast_numeric_fields
from gridfall.functions.values import percent_sql
from gridfall.operators.gate import get_valid_game_players, aggregate_seats
from gridfall.operators.records import (
    CONTACT_KEYS,
    details_as_json,
    extract_valid_profiles,
)
from gridfall.operators.repeat import replicate_rows_sql
from gridfall.registry import job
from gridfall.sources.tables import read_table

# Validation allows six opening column values, so each game-player row needs only six counters.
_OPENING_COLUMNS = {
    "opened_unknown": "NULL",
    **{f"opened_{n}": str(n) for n in range(GRID_WIDTH + 1)},
}
_UNPIVOT_OPENINGS = "stack({}, {}) AS (initial_column, openings)".format(
    len(_OPENING_COLUMNS),
    ", ".join(f"{column}, {name}" for name, column in _OPENING_COLUMNS.items()),
)

GAME_PLAYER_CONDITIONS = {
    "wins": "result = 'win'",
    "draws": "result = 'draw'",
    **{
        name: f"move_number = 1 AND grid_column <=> {column}"
        for name, column in _OPENING_COLUMNS.items()
    },
}
GAME_PLAYER_AGGREGATES = {
    name: f"count_if({condition})" for name, condition in GAME_PLAYER_CONDITIONS.items()
}

GAME_PLAYER_STATS = f"""
    SELECT game_id, player_id, {", ".join(f"{sql} AS {name}" for name, sql in GAME_PLAYER_AGGREGATES.items())}
    FROM {{moves}}
    GROUP BY game_id, player_id
"""

# Loads are validated independently, so a game id can have more than two players after an append.
# Each load adds at most two, which keeps the per-game window partitions small.
_MULTIPLE_OPPONENTS_ERROR = (
    "raise_error(concat('The winner of game ', game_id, ' has several opponents'))"
)

PLAYER_GAME = "SELECT game_id, player_id FROM {seats}"

# Here and below, joining on `<=>` lets AQE split a skewed key; see `operators.joins.lookup_join`.
GAME_SUMMARY = f"""
    WITH rosters AS (
        SELECT *,
            count(player_id) OVER game AS player_count,
            min(player_id) OVER game AS least_player,
            max(player_id) OVER game AS greatest_player
        FROM {{seats}}
        WINDOW game AS (PARTITION BY game_id)
    ),
    starts AS (SELECT *, {_UNPIVOT_OPENINGS} FROM rosters),
    ends AS (
        SELECT game_id, player_id, move_number, grid_column, result, count(*) AS endings
        FROM {{moves}}
        WHERE result IN ('win', 'draw')
        GROUP BY ALL
    ),
    pairings AS (
        SELECT
            starts.game_id, player_count, least_player, greatest_player,
            ends.move_number AS total_moves,
            starts.player_id AS initial_player,
            ends.player_id AS concluding_player,
            initial_column,
            ends.grid_column AS concluding_column,
            result,
            CASE WHEN result = 'win' THEN ends.player_id END AS winner,
            openings * endings AS copies
        FROM ends JOIN starts ON ends.game_id <=> starts.game_id
        WHERE openings > 0
    )
    SELECT
        game_id, total_moves, initial_player, concluding_player, initial_column, concluding_column,
        result, winner,
        CASE
            WHEN winner IS NULL THEN NULL
            WHEN player_count > 2 THEN {_MULTIPLE_OPPONENTS_ERROR}
            WHEN winner = least_player THEN greatest_player
            ELSE least_player
        END AS loser
    FROM ({replicate_rows_sql("pairings", "game_id, total_moves")})
"""

PLAYER_DETAILS = "SELECT player_id, {}, details, verbatim FROM {{players}}".format(
    ", ".join(
        f"try_variant_get(details, '$.{key}', 'string') AS {name}"
        for name, key in CONTACT_KEYS.items()
    )
)

# A game-player row pairs each opening with each win, so there is no need to build the summary rows.
FIRST_PLAYER_WINS = f"""
    SELECT initial_column, sum(openings * wins) AS initial_column_game_count
    FROM (SELECT wins, {_UNPIVOT_OPENINGS} FROM {{seats}} WHERE player_id IS NOT NULL AND wins > 0)
    WHERE openings > 0
    GROUP BY initial_column
"""

WINNING_INITIAL_COLUMN = f"""
    SELECT *,
        {percent_sql("initial_column_game_count", "total_game_count")} AS percent_of_total,
        row_number() OVER (ORDER BY initial_column_game_count DESC, initial_column NULLS LAST)
            AS sort_position
    FROM (
        SELECT *, sum(initial_column_game_count) OVER () AS total_game_count
        FROM ({FIRST_PLAYER_WINS})
    )
    ORDER BY sort_position
"""

NATIONALITY_PARTICIPATION = """
    WITH nationals AS (
        SELECT DISTINCT player_id, nationality FROM {player_details} WHERE player_id IS NOT NULL
    )
    SELECT
        nationality,
        count(DISTINCT game_id) AS game_count,
        row_number() OVER (ORDER BY nationality NULLS LAST) AS sort_position
    FROM {seats} AS seats JOIN nationals ON seats.player_id <=> nationals.player_id
    GROUP BY nationality
    ORDER BY sort_position
"""

# Count the won, lost and drawn summary rows for each game and non-null player id.
GAME_PLAYER_OUTCOMES = f"""
    WITH totals AS (
        SELECT game_id, player_id, wins,
            count(player_id) OVER game AS player_count,
            sum({" + ".join(_OPENING_COLUMNS)}) OVER game AS openings,
            sum(if(player_id IS NULL, 0, wins)) OVER game AS named_wins,
            sum(wins + draws) OVER game AS endings
        FROM {{seats}}
        WINDOW game AS (PARTITION BY game_id)
    )
    SELECT game_id, player_id, player_count,
        openings * wins AS won,
        openings * (named_wins - wins) AS lost,
        openings * (endings - named_wins) AS drew
    FROM totals
    WHERE player_id IS NOT NULL
"""

UNPIVOT_OUTCOMES = (
    "stack(3, 'won', won, 'lost', lost, 'drew', drew) AS (player_outcome, summaries)"
)

SINGLE_GAME_PLAYER = f"""
    WITH newcomers AS (
        SELECT player_id, any_value(struct(game_id, player_count, won, lost, drew)) AS game
        FROM ({GAME_PLAYER_OUTCOMES})
        GROUP BY player_id
        HAVING count(*) = 1
    ),
    outcomes AS (
        SELECT player_id, game_id, player_count, {UNPIVOT_OUTCOMES}
        FROM (SELECT player_id, game.* FROM newcomers)
    ),
    contacts AS (
        SELECT player_id, email_address, nationality, count(*) AS profiles
        FROM {{player_details}}
        WHERE email_address IS NOT NULL
        GROUP BY ALL
    ),
    audience AS (
        SELECT outcomes.*, email_address, nationality, profiles * summaries AS copies
        FROM contacts JOIN outcomes ON contacts.player_id <=> outcomes.player_id
        WHERE summaries > 0
    )
    SELECT player_id, game_id, email_address, nationality,
        if(player_outcome = 'lost' AND player_count > 2, {_MULTIPLE_OPPONENTS_ERROR}, player_outcome)
            AS player_outcome
    FROM ({replicate_rows_sql("audience", "player_id, email_address")})
"""

VIEWS = {
    "player_game": PLAYER_GAME,
    "game_summary": GAME_SUMMARY,
    "player_details": PLAYER_DETAILS,
    "winning_initial_column": WINNING_INITIAL_COLUMN,
    "nationality_participation": NATIONALITY_PARTICIPATION,
    "single_game_player": SINGLE_GAME_PLAYER,
}


def game_player_aggregates() -> dict[str, Column]:
    """Return `GAME_PLAYER_AGGREGATES` as column expressions to pass to `aggregate_seats`."""
    return {name: F.expr(sql) for name, sql in GAME_PLAYER_AGGREGATES.items()}


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid profiles from the staged feed, with `details` as a variant."""
    return extract_valid_profiles(read_table(spark, data_dir, "player_blobs"))


def _read_game_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_game_players(
        aggregate_seats(
            read_table(spark, data_dir, "game_moves"), **game_player_aggregates()
        )
    )


@job
def player_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players in each valid game, finished or not. Moves with no player yield a null id."""
    return get_valid_game_players(
        aggregate_seats(read_table(spark, data_dir, "game_moves"))
    )


@job
def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid game's opening move to its concluding move and identify the winner and loser.

    Duplicates fan out: two opening moves and two concluding moves produce four rows.
    """
    moves = read_table(spark, data_dir, "game_moves").withColumns(cast_numeric_fields())
    return spark.sql(
        GAME_SUMMARY, seats=_read_game_players(spark, data_dir), moves=moves
    )


@job
def player_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid profile as JSON text, along with its nationality and email address."""
    details = spark.sql(PLAYER_DETAILS, players=read_profiles(spark, data_dir))
    return details.withColumn("details", details_as_json()).drop("verbatim")


@job
def winning_initial_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank opening columns by frequency among games won by the first player.

    The percentage is a share of these wins, not a win rate; see `opening_win_rates` for the rate.
    """
    return spark.sql(WINNING_INITIAL_COLUMN, seats=_read_game_players(spark, data_dir))


@job
def nationality_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid games per nationality. A game whose players share a nationality counts once."""
    return spark.sql(
        NATIONALITY_PARTICIPATION,
        seats=player_game(spark, data_dir),
        player_details=read_profiles(spark, data_dir),
    )


@job
def single_game_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game outcome for players with exactly one valid game and an email address."""
    return spark.sql(
        SINGLE_GAME_PLAYER,
        seats=_read_game_players(spark, data_dir),
        player_details=read_profiles(spark, data_dir),
    )
