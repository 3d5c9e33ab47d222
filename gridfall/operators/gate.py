"""Data quality validation for moves: each game is accepted or rejected as a whole.

A game is valid if it has an id, no invalid moves and exactly two players. Validation runs two
aggregations: first per *seat* (one player's moves in one game), then per game. Both use map-side
partial aggregation with fixed-size state, so large games do not cause task skew. Reports can add
their own aggregates to either step to avoid a second pass over the moves.

`key` lists the columns that identify a game, e.g. `("load_id", "game_id")` to validate per load.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.functions.moves import (
    PLAYERS_PER_GAME,
    is_invalid_move,
    cast_numeric_fields,
)
from gridfall.functions.values import parse_expressions, alias_columns, sums
from gridfall.operators.joins import HOT_KEY_ROWS, salted_lookup_join
from gridfall.schemas import QUALITY_FLAG_COLUMN

GAME_KEY = ("game_id",)
VALIDATION_COUNT_COLUMNS = ("row_count", "bad_rows")


def passes() -> Column:
    """Return the game validity predicate over game_id, bad_rows and player_count."""
    return F.expr(
        f"game_id IS NOT NULL AND bad_rows = 0 AND player_count = {PLAYERS_PER_GAME}"
    )


def aggregate_seats(
    staged_moves: DataFrame, key: Sequence[str] = GAME_KEY, **extra_aggs: Column
) -> DataFrame:
    """Aggregate typed moves to one row per seat, with row_count, bad_rows and `extra_aggs`."""
    return (
        staged_moves.withColumns({"is_bad": is_invalid_move(), **cast_numeric_fields()})
        .groupBy(*key, "player_id")
        .agg(
            *alias_columns(
                {
                    "row_count": F.count("*"),
                    "bad_rows": F.count_if("is_bad"),
                    **extra_aggs,
                }
            )
        )
    )


def validate_games_from_seats(
    seats: DataFrame, key: Sequence[str] = GAME_KEY, **extra_aggs: Column
) -> DataFrame:
    """Aggregate seats to one row per game, with a quality flag, player_count and `extra_aggs`."""
    return (
        seats.groupBy(*key)
        .agg(
            *sums(*VALIDATION_COUNT_COLUMNS),
            F.count("player_id").alias("player_count"),
            *alias_columns(extra_aggs),
        )
        .withColumn(QUALITY_FLAG_COLUMN, passes())
    )


def validate_games(staged_moves: DataFrame, key: Sequence[str] = GAME_KEY) -> DataFrame:
    """Return one row per game, with row_count, bad_rows, player_count and a quality flag."""
    return validate_games_from_seats(aggregate_seats(staged_moves, key), key)


def find_rejected_games(
    staged_moves: DataFrame, key: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return the keys of invalid games. These are rare, so they are the cheaper side to join."""
    return (
        validate_games(staged_moves, key)
        .where(~F.col(QUALITY_FLAG_COLUMN))
        .select(*key)
    )


def get_valid_game_players(
    seats: DataFrame, key: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return the seats of valid games with their seat-level aggregates, without a join.

    A valid game has at most three seats: two players, plus any moves with a null player id. These
    are packed into three struct columns during validation and exploded afterwards.
    """
    seat_struct = (
        f"struct({', '.join(seats.drop(*key, *VALIDATION_COUNT_COLUMNS).columns)})"
    )
    packed_seats = parse_expressions(
        least=f"min(if(player_id IS NULL, NULL, {seat_struct}))",
        greatest=f"max(if(player_id IS NULL, NULL, {seat_struct}))",
        nameless=f"max(if(player_id IS NULL, {seat_struct}, NULL))",
    )
    seat_array = (
        "if(nameless IS NULL, array(least, greatest), array(least, greatest, nameless))"
    )
    games = validate_games_from_seats(seats, key, **packed_seats).where(
        QUALITY_FLAG_COLUMN
    )
    return games.selectExpr(*key, f"inline({seat_array})")


def flag_game_validity(
    staged_moves: DataFrame, key: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Add each game's quality flag to its staged moves, leaving the other columns unchanged.

    Only flags for invalid or very large games are joined; all other games default to valid. Moves
    with a null game id count as one invalid game, so they are also salted if they form a hot key.
    """
    game_flags = validate_games(staged_moves, key).select(
        *key, "row_count", QUALITY_FLAG_COLUMN
    )
    invalid_or_hot_games = game_flags.where(
        f"NOT {QUALITY_FLAG_COLUMN} OR row_count > {HOT_KEY_ROWS}"
    )
    flagged_moves = salted_lookup_join(staged_moves, invalid_or_hot_games, key, "left")
    return flagged_moves.withColumn(
        QUALITY_FLAG_COLUMN, F.coalesce(QUALITY_FLAG_COLUMN, F.lit(True))
    )


def get_valid_moves(
    staged_moves: DataFrame, key: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return the moves of valid games, with numeric fields cast to int."""
    return split_moves_by_validity(flag_game_validity(staged_moves, key))[0]


def split_moves_by_validity(flagged_moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flagged moves into typed valid moves and raw rejected moves."""
    valid_moves = flagged_moves.where(QUALITY_FLAG_COLUMN).withColumns(
        cast_numeric_fields()
    )
    return valid_moves.drop(QUALITY_FLAG_COLUMN), flagged_moves.where(
        ~F.col(QUALITY_FLAG_COLUMN)
    ).drop(QUALITY_FLAG_COLUMN)
