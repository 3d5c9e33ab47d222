"""Data quality reports: validation results, rejection reasons and audits of accepted games."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.moves import (
    rule_violations,
    is_all_digits,
    is_concluding,
    cast_numeric_fields,
)
from gridfall.functions.values import parse_expressions, alias_columns, sums
from gridfall.operators.gate import (
    GAME_KEY,
    validate_games,
    validate_games_from_seats,
    flag_game_validity,
    aggregate_seats,
)
from gridfall.operators.joins import salted_lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.operators.ranking import with_distributed_row_number
from gridfall.operators.records import (
    InvalidPageCounter,
    details_as_json,
    flag_record_validity,
    explode_pages,
)
from gridfall.operators.replay import aggregate_game_moves
from gridfall.registry import job
from gridfall.schemas import MOVE_FIELDS, QUALITY_FLAG_COLUMN, TIMESTAMP_COLUMN
from gridfall.session import bloom_filtered_joins
from gridfall.sources.tables import read_table

log = logging.getLogger(__name__)

_MAX_ID_DIGITS = 18


def count_rejects(
    staged_moves: DataFrame, pages: DataFrame, counter: InvalidPageCounter | None = None
) -> DataFrame:
    """Return the staged, passed and rejected row counts for each feed."""

    def summarize_feed(
        feed: str, validated_df: DataFrame, row_count: Column
    ) -> DataFrame:
        staged_rows = F.coalesce(F.sum(row_count), F.lit(0))
        passed_rows = F.coalesce(
            F.sum(F.when(F.col(QUALITY_FLAG_COLUMN), row_count)), F.lit(0)
        )
        return validated_df.select(
            F.lit(feed).alias("feed"),
            staged_rows.alias("staged_rows"),
            passed_rows.alias("passed_rows"),
            (staged_rows - passed_rows).alias("rejected_rows"),
            (staged_rows > passed_rows).alias("warning"),
        )

    game_counts = summarize_feed(
        "games", validate_games(staged_moves), F.col("row_count")
    )
    records = flag_record_validity(explode_pages(pages, counter=counter))
    return game_counts.unionByName(summarize_feed("players", records, F.lit(1)))


def count_violations_by_game(staged_moves: DataFrame) -> DataFrame:
    """Count violations per rule for each invalid game. Rows with a null id count as one game."""
    rules = rule_violations()
    game_players = aggregate_seats(
        staged_moves.withColumns(rules), **{rule: F.count_if(rule) for rule in rules}
    )
    games = validate_games_from_seats(
        game_players, **{rule: F.sum(rule) for rule in rules}
    )
    return games.where(~F.col(QUALITY_FLAG_COLUMN)).select(
        "game_id", "row_count", *rules, "player_count"
    )


def list_game_layers(staged_moves: DataFrame) -> DataFrame:
    """Return each game's layer and sort position in it: numeric ids by value, then others as text."""
    is_numeric_id = is_all_digits("game_id") & F.length("game_id").between(
        1, _MAX_ID_DIGITS
    )
    games = (
        validate_games(staged_moves)
        .where(F.isnotnull("game_id"))
        .select(
            "game_id",
            F.when(F.col(QUALITY_FLAG_COLUMN), "prepared")
            .otherwise("error")
            .alias("layer"),
        )
    )
    sort_keys = [
        F.when(is_numeric_id, F.col("game_id").cast("bigint")).asc_nulls_last(),
        "game_id",
    ]
    return with_distributed_row_number(games, "layer", sort_keys, "sort_position")


def audit_sequences(staged_moves: DataFrame) -> DataFrame:
    """Find valid games with duplicate, conflicting, missing or out-of-turn moves, or extra results.

    The validation pass already rules out most games, so only the remaining candidates are audited.
    Each distinct move is counted under its own move number and also emitted as `next_mover` under
    the previous number, which allows comparing consecutive moves without sorting a game.

    Runs eagerly, because both the candidates and the results are saved.
    """
    is_clean = "length(moves) = row_count AND length(replace(results, '-')) <= 1"
    candidates = (
        aggregate_game_moves(staged_moves)
        .where(f"({is_clean}) IS NOT TRUE")
        .select("game_id", "row_count")
    )
    candidates, metrics = save_with_metrics(candidates, "suspects", games=F.count("*"))
    # A valid game has two players, so min and max cover every possible next mover.
    next_movers = "(min(next_mover), max(next_mover))"
    move_number_aggregates = parse_expressions(
        moves="count(concludes)",
        results="count_if(concludes)",
        moves_twice=f"min(mover) IN {next_movers} OR max(mover) IN {next_movers}",
    )
    anomaly_counts = parse_expressions(
        clashing_numbers="count(if(moves > 1, move_number, NULL))",
        missing_numbers="coalesce(max(move_number), 0) - count_if(move_number > 0)",
        turn_breaks="count(if(moves_twice, move_number, NULL))",
        extra_results="greatest(sum(results) - 1, 0)",
    )
    audited_games = (
        salted_lookup_join(
            staged_moves.withColumns(cast_numeric_fields()), candidates, GAME_KEY
        )
        .select(*MOVE_FIELDS)
        .distinct()
        .withColumn("concludes", is_concluding())
        .selectExpr(
            "game_id",
            "stack(2, move_number, player_id, NULL, concludes,"
            " move_number - 1, NULL, player_id, NULL)"
            " AS (move_number, mover, next_mover, concludes)",
        )
        .groupBy("game_id", "move_number")
        .agg(*alias_columns(move_number_aggregates))
        .where("moves > 0")
        .groupBy("game_id")
        .agg(*sums("moves"), *alias_columns(anomaly_counts))
    )
    # `row_count > 0` is always true; the predicate is required by `bloom_filtered_joins`.
    anomalous_games = (
        audited_games.join(candidates.where("row_count > 0"), "game_id")
        .selectExpr("game_id", "row_count - moves AS repeated_rows", *anomaly_counts)
        .where(F.greatest("repeated_rows", *anomaly_counts) > 0)
    )
    with bloom_filtered_joins(staged_moves.sparkSession, metrics["games"]):
        return save_table(anomalous_games, "flawed_games")


def sample_whole_games(
    moves: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample games, keeping all their rows. Selection depends only on the game id and the seed."""
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64("game_id", F.lit(seed)), 11
    ) / float(1 << 53)
    return moves.where(F.isnotnull("game_id") & (normalized_hash < fraction))


@job
def mark_game_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flag each staged move with its game's validation result and save the rows for inspection."""
    return save_table(
        flag_game_validity(read_table(spark, data_dir, "game_moves")),
        "staged_moves",
        folder,
    )


@job
def debatch_players(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Explode staged pages into records, flag their validity and save them as a staging table."""
    pages = read_table(spark, data_dir, "player_blobs")
    invalid_page_counter = InvalidPageCounter()
    records = flag_record_validity(explode_pages(pages, counter=invalid_page_counter))
    json_records = records.select(
        "player_id", details_as_json(), TIMESTAMP_COLUMN, QUALITY_FLAG_COLUMN
    )
    staged_players = save_table(json_records, "staged_players", folder)
    invalid_page_counter.warn()
    return staged_players


@job
def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts for both staged feeds and warn about rejected rows and invalid pages."""
    feeds = (
        read_table(spark, data_dir, name) for name in ("game_moves", "player_blobs")
    )
    rejects = F.collect_list(
        F.when(F.col("warning"), F.struct("rejected_rows", "feed"))
    )
    invalid_page_counter = InvalidPageCounter()
    counts, metrics = save_with_metrics(
        count_rejects(*feeds, invalid_page_counter), "counts", rejects=rejects
    )
    invalid_page_counter.warn()
    for rejected_rows, feed in metrics["rejects"]:
        log.warning("Rejected %d rows of the %s feed", rejected_rows, feed)
    return counts


@job
def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules each quarantined game violates and how often."""
    return count_violations_by_game(read_table(spark, data_dir, "game_moves"))


@job
def game_verdict_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prepared and rejected games, ranked within each layer by the numeric value of the id."""
    return list_game_layers(read_table(spark, data_dir, "game_moves"))


@job
def move_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find move sequence anomalies that game validation does not check for."""
    return audit_sequences(read_table(spark, data_dir, "game_moves"))


@job
def sample_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of staged games for testing validation and reports."""
    return sample_whole_games(read_table(spark, data_dir, "game_moves"))
