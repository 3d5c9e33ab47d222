"""Compact fact tables of valid games, derived from staged moves for use in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.functions.moves import IS_CONCLUDING, RESULT_CODE
from gridfall.functions.values import parse_expressions, alias_columns
from gridfall.operators.gate import (
    GAME_KEY,
    validate_games_from_seats,
    find_rejected_games,
    aggregate_seats,
)
from gridfall.operators.joins import lookup_join
from gridfall.schemas import QUALITY_FLAG_COLUMN, TIMESTAMP_COLUMN

# Aggregates that count games in total and by outcome.
OUTCOME_COUNTS = {
    "game_count": "count(*)",
    "first_wins": "count_if(winner = first_player)",
    "second_wins": "count_if(winner = second_player)",
    "draws": "count_if(winner IS NULL)",
}

# Game-level aggregates that identify both players of a valid game.
PLAYER_PAIR_AGGREGATES = {
    "least_player": "min(player_id)",
    "greatest_player": "max(player_id)",
}

# Encodes a valid move's number, column and result as the digits of one integer, with 0 for null.
_MOVE_SIGNATURE_SQL = f"100 * coalesce(move_number + 1L, 0) + 10 * coalesce(grid_column + 1L, 0) + {RESULT_CODE}"


def opponent_sql(player: str) -> str:
    """Return SQL for the opponent, null if `player` is null. Requires `PLAYER_PAIR_AGGREGATES`."""
    return (
        f"CASE {player} WHEN least_player THEN greatest_player"
        " WHEN greatest_player THEN least_player END"
    )


def build_game_facts(staged_moves: DataFrame) -> DataFrame:
    """Return one row per valid game with exactly one distinct opening and one distinct ending.

    A seat's moves are identical if their minimum and maximum signatures match, which deduplicates
    them without a distinct step.
    """

    def all_identical_sql(condition: str) -> str:
        signatures = f"if({condition}, {_MOVE_SIGNATURE_SQL}, NULL)"
        return f"min({signatures}) = max({signatures})"

    def unique_player_sql(flag: str) -> str:
        return f"if(count({flag}) = 1, max(if({flag}, player_id, NULL)), NULL)"

    rollup_aggs = {
        "initial_column": "max(if(move_number = 1, grid_column, NULL))",
        "total_moves": f"max(if({IS_CONCLUDING}, move_number, NULL))",
        "is_won": "bool_or(result = 'win')",
        "finished_at": f"min(if({IS_CONCLUDING}, {TIMESTAMP_COLUMN}, NULL))",
    }
    seat_aggs = parse_expressions(
        one_opening=all_identical_sql("move_number = 1"),
        one_ending=all_identical_sql(IS_CONCLUDING),
        **rollup_aggs,
    )
    game_aggs = parse_expressions(
        first_player=unique_player_sql("one_opening"),
        last_player=unique_player_sql("one_ending"),
        **{name: f"max({name})" for name in rollup_aggs},
        **PLAYER_PAIR_AGGREGATES,
    )
    return (
        validate_games_from_seats(
            aggregate_seats(staged_moves, **seat_aggs), **game_aggs
        )
        .where(
            f"{QUALITY_FLAG_COLUMN} AND first_player IS NOT NULL AND last_player IS NOT NULL"
        )
        .selectExpr(
            "game_id",
            "first_player",
            f"{opponent_sql('first_player')} AS second_player",
            "initial_column",
            "total_moves",
            "if(is_won, 'win', 'draw') AS result",
            "if(is_won, last_player, NULL) AS winner",
            f"if(is_won, {opponent_sql('last_player')}, NULL) AS loser",
            "finished_at",
        )
    )


def appearances(games: DataFrame) -> DataFrame:
    """Unpivot game facts into two rows per game, one for each player.

    Adds `player_id`, `opponent`, `opened`, `won`, `lost` and `points` (0.5 for a draw).
    """
    return games.selectExpr(
        "*",
        "stack(2, first_player, second_player, true, second_player, first_player, false)"
        " AS (player_id, opponent, opened)",
    ).selectExpr(
        "*",
        "player_id <=> winner AS won",
        "player_id <=> loser AS lost",
        "CASE player_id WHEN winner THEN 1D WHEN loser THEN 0D ELSE 0.5D END AS points",
    )


def outcome_counts() -> list[Column]:
    return alias_columns(parse_expressions(**OUTCOME_COUNTS))


def pairings(staged_moves: DataFrame) -> DataFrame:
    """Count valid games per player pair as `game_count`, including unfinished games."""
    games = validate_games_from_seats(
        aggregate_seats(staged_moves), **parse_expressions(**PLAYER_PAIR_AGGREGATES)
    ).where(QUALITY_FLAG_COLUMN)
    return games.groupBy(*PLAYER_PAIR_AGGREGATES).agg(F.count("*").alias("game_count"))


def daily_seats(staged_moves: DataFrame) -> DataFrame:
    """Return the `move_count` per valid game, player and `day`."""
    staged_moves = staged_moves.where(F.isnotnull("game_id"))
    seats = staged_moves.groupBy(
        "game_id", "player_id", F.col(TIMESTAMP_COLUMN).cast("date").alias("day")
    )
    return lookup_join(
        seats.agg(F.count("*").alias("move_count")),
        find_rejected_games(staged_moves),
        GAME_KEY,
        "anti",
    )
