"""Reports on daily and weekly player activity, demographics and live feed latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.functions.clock import truncate_to_week
from gridfall.functions.messages import (
    LIVE_MOVE_FIELDS,
    delay_band,
    is_within_clock_tolerance,
)
from gridfall.functions.values import percent, sums
from gridfall.operators.facts import daily_seats
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_table
from gridfall.plans.profiles import flatten
from gridfall.plans.reporting import player_game, read_profiles
from gridfall.registry import job
from gridfall.sources.tables import read_table
from gridfall.warehouse.merges import player_history

DIMENSIONS = ("nationality", "gender", "birth_decade")
_TRAILING_DAYS = 7


def get_on_time_moves(messages: DataFrame) -> DataFrame:
    """Return the deduplicated moves from messages within the clock tolerance."""
    return (
        messages.where(is_within_clock_tolerance()).select(*LIVE_MOVE_FIELDS).distinct()
    )


def compute_daily_activity(player_games: DataFrame) -> DataFrame:
    """Count games and active, new and rolling 7-day active players for each day with a move.

    Each of a player's active days is expanded to a date range that ends before their next active
    day and spans at most a week. The ranges never overlap, so a row count gives distinct players.
    """
    player_games = save_table(
        player_games.select("game_id", "player_id", "day"), "daily_seats"
    )
    day = F.col("day")
    player_window = Window.partitionBy("player_id").orderBy("day")
    range_end = F.least(F.lead(day).over(player_window), day + _TRAILING_DAYS) - 1
    is_active = F.isnotnull("player_id") & (F.col("activity_day") == day)
    player_counts = (
        player_games.select("player_id", day)
        .distinct()
        .withColumns(
            {"until": range_end, "is_new": F.row_number().over(player_window) == 1}
        )
        .withColumn(
            "activity_day",
            F.explode(F.sequence(F.unix_date(day), F.unix_date("until"))),
        )
        .withColumn("activity_day", F.date_from_unix_date("activity_day"))
        .groupBy("activity_day")
        .agg(
            F.count_if(is_active).alias("active_players"),
            F.count_if(is_active & F.col("is_new")).alias("new_players"),
            F.count("player_id").alias("active_players_7d"),
        )
    )
    game_counts = player_games.groupBy(day.alias("activity_day")).agg(
        F.count_distinct("game_id").alias("game_count")
    )
    return game_counts.join(player_counts, "activity_day")


def compute_cohort_retention(player_games: DataFrame) -> DataFrame:
    """Compute weekly retention, with players grouped into cohorts by their first active week."""
    week = F.col("week")
    cohort_size = F.max("active_players").over(Window.partitionBy("cohort_week"))
    return (
        player_games.where(F.isnotnull("player_id"))
        .select("player_id", truncate_to_week(F.col("day")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy("player_id")))
        .withColumn("week_offset", (F.datediff(week, "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("active_players"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_players",
        )
        .withColumn("retention_percent", percent("active_players", "cohort_size"))
    )


def build_participation_cube(
    player_games: DataFrame, flat_profiles: DataFrame
) -> DataFrame:
    """Count distinct players and games for every subset of `DIMENSIONS`.

    `rolled_up` is the grouping ID: one bit per rolled-up dimension, with nationality as the highest.
    """
    decade = (F.floor(F.year(F.col("born_at").cast("date")) / 10) * 10).cast("int")
    demographics = flat_profiles.withColumn("birth_decade", decade).where(
        F.isnotnull("player_id")
    )
    enriched = lookup_join(
        player_games,
        demographics.select("player_id", *DIMENSIONS).distinct(),
        ["player_id"],
    )
    entities = enriched.select(
        F.expr("stack(2, true, player_id, false, game_id) AS (is_player, id)"),
        F.struct(*DIMENSIONS).alias("traits"),
    )
    entity_key = ["is_player", "id"]
    entities = save_table(entities.distinct(), "members")
    entity_stats = entities.groupBy(*entity_key).agg(
        F.count("*").alias("kinds"),
        F.array(F.min("traits"), F.max("traits")).alias("pair"),
    )

    # Nearly all players and games have one or two dimension tuples; aggregate these before exploding.
    pair_cells = F.array_union(
        _cube_cells(F.col("pair")[0]), _cube_cells(F.col("pair")[1])
    )
    low_cardinality = (
        entity_stats.where("kinds <= 2").groupBy("is_player", "pair").count()
    )
    low_cardinality = low_cardinality.select(
        "is_player", F.explode(pair_cells).alias("cell"), "count"
    )
    high_cardinality = lookup_join(
        entities, entity_stats.where("kinds > 2"), entity_key, "semi"
    )
    high_cardinality = high_cardinality.select(
        *entity_key, F.explode(_cube_cells(F.col("traits"))).alias("cell")
    ).distinct()
    counts = low_cardinality.union(
        high_cardinality.select("is_player", "cell", F.lit(1))
    ).selectExpr(
        "cell.*",
        "if(is_player, count, 0) AS player_count",
        "if(is_player, 0, count) AS game_count",
    )
    return counts.groupBy("rolled_up", *DIMENSIONS).agg(
        *sums("player_count", "game_count")
    )


def _cube_cells(dimension_values: Column) -> Column:
    """Return an array of the cube cells that a struct of dimension values contributes to."""

    def build_cell(grouping_id: int) -> Column:
        keep_flags = (
            not grouping_id >> bit & 1 for bit in reversed(range(len(DIMENSIONS)))
        )
        values = (
            F.when(F.lit(keep), dimension_values[name]).alias(name)
            for name, keep in zip(DIMENSIONS, keep_flags)
        )
        return F.struct(F.lit(grouping_id).alias("rolled_up"), *values)

    return F.array(*map(build_cell, range(2 ** len(DIMENSIONS))))


def bucket_arrival_delays(messages: DataFrame) -> DataFrame:
    """Count messages and games by arrival date and delay bucket."""
    return messages.groupBy(
        F.col("received_at").cast("date").alias("received_day"),
        delay_band().alias("delay_band"),
    ).agg(
        F.count("*").alias("message_count"),
        F.count_distinct("game_id").alias("game_count"),
    )


def count_moves_by_player_version(moves: DataFrame, history: DataFrame) -> DataFrame:
    """Count moves and games by day and nationality, using a point-in-time join to player history."""
    played_at = F.col("played_at")
    is_effective = (F.col("valid_from") <= played_at) & (
        F.isnull("valid_to") | (played_at < F.col("valid_to"))
    )
    return (
        lookup_join(moves, history, ["player_id"])
        .where(is_effective)
        .groupBy(played_at.cast("date").alias("play_day"), "nationality")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("game_id").alias("game_count"),
        )
    )


@job
def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily games, active players, new players and rolling 7-day active players."""
    return compute_daily_activity(
        daily_seats(read_table(spark, data_dir, "game_moves"))
    )


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention: how many players return in each week after their first."""
    return compute_cohort_retention(
        daily_seats(read_table(spark, data_dir, "game_moves"))
    )


@job
def participation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players and games by nationality, gender and birth decade, with all subtotals."""
    return build_participation_cube(
        player_game(spark, data_dir), flatten(read_profiles(spark, data_dir))
    )


@job
def late_move_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays of live moves, to assess how much a watermark would drop."""
    return bucket_arrival_delays(read_table(spark, data_dir, "live_moves"))


@job
def nationality_at_move_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report participation by each player's nationality as of the move, not their current one."""
    moves = get_on_time_moves(read_table(spark, data_dir, "live_moves"))
    return count_moves_by_player_version(moves, player_history(spark, data_dir))
