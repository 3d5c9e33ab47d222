"""The game fact table and reports on game openings, lengths and outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.functions.moves import IS_CONCLUDING
from gridfall.functions.values import parse_expressions, percent, sums, wilson_interval
from gridfall.operators.facts import (
    OUTCOME_COUNTS,
    PLAYER_PAIR_AGGREGATES,
    build_game_facts,
    opponent_sql,
    outcome_counts,
)
from gridfall.operators.gate import validate_games_from_seats, aggregate_seats
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_table
from gridfall.plans.reporting import read_profiles
from gridfall.registry import job
from gridfall.schemas import QUALITY_FLAG_COLUMN, TIMESTAMP_COLUMN
from gridfall.sources.tables import read_table


def find_unfinished_games(staged_moves: DataFrame) -> DataFrame:
    """Find valid games with no result, and the next player to move if the last mover is unambiguous."""
    progress_aggs = {
        "concluded": f"max({IS_CONCLUDING})",
        "last_move_number": "max(move_number)",
        "last_seen_at": f"max({TIMESTAMP_COLUMN})",
    }
    last_move_sql = "if(player_id IS NULL, NULL, coalesce(last_move_number, -1))"
    has_unique_last_mover = f"max({last_move_sql}) = max(last_move_number) AND min({last_move_sql}) < max({last_move_sql})"
    game_aggs = parse_expressions(
        last_mover=f"if({has_unique_last_mover}, max_by(player_id, {last_move_sql}), NULL)",
        **{name: f"max({name})" for name in progress_aggs},
        **PLAYER_PAIR_AGGREGATES,
    )
    games = validate_games_from_seats(
        aggregate_seats(staged_moves, **parse_expressions(**progress_aggs)), **game_aggs
    )
    next_player_sql = f"{opponent_sql('last_mover')} AS player_to_move"
    unfinished = games.where(f"{QUALITY_FLAG_COLUMN} AND NOT concluded")
    return unfinished.selectExpr(
        "game_id", "last_move_number", "last_seen_at", next_player_sql
    )


def compute_opening_win_rates(games: DataFrame) -> DataFrame:
    """Compute the first player's win rate per opening column, with its 95% Wilson interval."""
    wins = F.col("first_wins")
    game_count = F.col("game_count")
    low, high = wilson_interval(wins, game_count)
    opening_counts = games.groupBy("initial_column").agg(*outcome_counts())
    return opening_counts.withColumns(
        {"win_rate": wins / game_count, "rate_low": low, "rate_high": high}
    )


def compute_length_distribution(games: DataFrame) -> DataFrame:
    """Count games by outcome and length, with the cumulative percentage within each outcome."""
    outcome = (
        F.when(F.col("winner") == F.col("first_player"), "first_win")
        .when(F.isnotnull("winner"), "second_win")
        .otherwise("draw")
    )
    outcome_window = Window.partitionBy("outcome")
    return (
        games.where(F.isnotnull("total_moves"))
        .groupBy(outcome.alias("outcome"), "total_moves")
        .agg(F.count("*").alias("game_count"))
        .withColumn(
            "so_far", F.sum("game_count").over(outcome_window.orderBy("total_moves"))
        )
        .withColumn("total", F.sum("game_count").over(outcome_window))
        .withColumn("cumulative_percent", percent("so_far", "total"))
        .drop("so_far", "total")
    )


def aggregate_nationality_matchups(games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count outcomes by both players' nationalities; a missing or ambiguous nationality is null."""
    unique_nationality = F.when(
        F.min("nationality") == F.max("nationality"), F.min("nationality")
    )
    nationality_lookup = profiles.groupBy("player_id").agg(unique_nationality)
    first_lookup = nationality_lookup.toDF("first_player", "first_nationality")
    second_lookup = nationality_lookup.toDF("second_player", "second_nationality")

    pair_counts = games.groupBy("first_player", "second_player").agg(*outcome_counts())
    partial_counts = (
        lookup_join(pair_counts, first_lookup, ["first_player"], "left")
        .groupBy("first_nationality", "second_player")
        .agg(*sums(*OUTCOME_COUNTS))
    )
    return (
        lookup_join(partial_counts, second_lookup, ["second_player"], "left")
        .groupBy("first_nationality", "second_nationality")
        .agg(*sums(*OUTCOME_COUNTS))
    )


def read_game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `finished_games` without materializing them."""
    return build_game_facts(read_table(spark, data_dir, "game_moves"))


@job
def finished_games(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the fact table: one row per valid game with an unambiguous opening and result."""
    return save_table(read_game_facts(spark, data_dir), "finished_games", folder)


@job
def unfinished_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid games excluded from the summary because they have no result."""
    return find_unfinished_games(read_table(spark, data_dir, "game_moves"))


@job
def opening_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first player's observed win rate for each opening column."""
    return compute_opening_win_rates(read_game_facts(spark, data_dir))


@job
def game_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of game lengths by outcome."""
    return compute_length_distribution(read_game_facts(spark, data_dir))


@job
def nationality_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes by first and second player nationality, counting each finished game once."""
    return aggregate_nationality_matchups(
        read_game_facts(spark, data_dir), read_profiles(spark, data_dir)
    )
