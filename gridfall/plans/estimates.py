"""Estimates from mergeable sketches, for when exact distinct counts and quantiles cost too much."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.clock import to_micros, truncate_to_week
from gridfall.functions.messages import is_within_clock_tolerance
from gridfall.functions.moves import parse_int
from gridfall.functions.values import sums
from gridfall.operators.facts import daily_seats
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_table
from gridfall.operators.records import nationalities
from gridfall.plans.boards import read_legal_games
from gridfall.plans.reporting import player_game, read_profiles
from gridfall.registry import job
from gridfall.sources.tables import read_table

# Sketches of 2^14 entries have a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
MERGE_GROUPS = 256


def estimate_participation(player_games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate distinct games and players per nationality.

    Theta sketches keep the smallest hashes, so row order and duplicates don't affect the estimates.
    """
    entities = ("game", "player")
    sketches = (
        f"theta_sketch_agg(xxhash64({entity}_id), {SKETCH_BITS}) AS {entity}s"
        for entity in entities
    )
    estimates = (
        f"theta_sketch_estimate(theta_union_agg({entity}s, {SKETCH_BITS})) AS {entity}_estimate"
        for entity in entities
    )
    return (
        lookup_join(player_games, nationalities(profiles), ["player_id"])
        .groupBy("nationality", _partial_merge_key())
        .agg(*map(F.expr, sketches))
        .groupBy("nationality")
        .agg(*map(F.expr, estimates))
    )


def build_daily_sketches(player_games: DataFrame) -> DataFrame:
    """Build a daily move count and HyperLogLog sketch (at most 16 KiB) for non-null player IDs."""
    # Hash IDs first because the sketch ignores the empty string, which is a valid ID.
    sketch = F.hll_sketch_agg(F.xxhash64("player_id"), SKETCH_BITS).alias("players")
    return (
        player_games.where(F.isnotnull("player_id"))
        .groupBy("day")
        .agg(*sums("move_count"), sketch)
    )


def estimate_periods(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily move counts and distinct player estimates by day, week, month and all time."""
    day = F.col("day")
    period_starts = {
        "day": day,
        "week": truncate_to_week(day),
        "month": F.trunc(day, "month"),
        "all": None,
    }
    periods = F.create_map(
        *(F.lit(part) for entry in period_starts.items() for part in entry)
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            *sums("move_count"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("player_estimate"),
        )
        .drop("period")
    )


def think_times(messages: DataFrame) -> DataFrame:
    """Compute the `micros` between consecutive moves, using each move's earliest on-time message.

    Each message is emitted under its own move number and the next, so a single aggregation pairs
    consecutive moves. `player_id` comes from the move's earliest message.
    """
    current_and_next = F.expr(
        "stack(2, number, at, NULL, try_add(number, 1), NULL, at) AS (move_number, at, previous_at)"
    )
    earliest_message = F.min(F.when(F.isnotnull("at"), F.struct("at", "player_id")))
    return (
        messages.where(is_within_clock_tolerance() & F.isnotnull("game_id"))
        .withColumns(
            {"number": parse_int("move_number"), "at": to_micros(F.col("played_at"))}
        )
        .select("game_id", "player_id", current_and_next)
        .where(F.isnotnull("move_number"))
        .groupBy("game_id", "move_number")
        .agg(
            earliest_message["player_id"].alias("player_id"),
            (F.min("at") - F.min("previous_at")).alias("micros"),
        )
        .where(F.col("micros") >= 0)
    )


def estimate_quantiles(durations: DataFrame) -> DataFrame:
    """Estimate the think time `QUANTILES` for each move number."""
    percentiles = F.percentile_approx(
        "micros", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return durations.groupBy("move_number").agg(
        F.count("*").alias("game_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_sequences(games: DataFrame, support: float = 0.002) -> DataFrame:
    """Find all move sequences with a frequency of at least `support`, and none below half of it.

    A frequent-items sketch of m entries has an error of at most 3.5/m of the total. It is sized to
    keep the error below a quarter of `support`, and the threshold is midway between the two bounds.
    """
    sketch_size = 2 ** math.ceil(math.log2(4 * 3.5 / support))
    sketch = F.expr(f"approx_top_k_accumulate(moves, {sketch_size}) AS sketch")
    return (
        games.groupBy(_partial_merge_key())
        .agg(sketch, F.count("*").alias("total"))
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            *sums("total"),
        )
        .selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)}))"
        )
        .where(F.col("count") >= 0.75 * support * F.col("total"))
        .select(F.col("item").alias("moves"), F.col("count").alias("game_estimate"))
    )


def _partial_merge_key() -> Column:
    """Return a key for pre-merging large sketches, so no task receives one from every partition."""
    return F.spark_partition_id() % MERGE_GROUPS


@job
def approx_nationality_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of valid games and active players per nationality."""
    return estimate_participation(
        player_game(spark, data_dir), read_profiles(spark, data_dir)
    )


@job
def approx_active_players(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save one small sketch per day and merge them to estimate active players over longer periods."""
    daily_sketches = build_daily_sketches(
        daily_seats(read_table(spark, data_dir, "game_moves"))
    )
    return estimate_periods(save_table(daily_sketches, "daily_summaries", folder))


@job
def approx_think_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 think time for each move number."""
    return estimate_quantiles(think_times(read_table(spark, data_dir, "live_moves")))


@job
def approx_frequent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent full-game move sequences using bounded memory."""
    return find_frequent_sequences(read_legal_games(spark, data_dir))
