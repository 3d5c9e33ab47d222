"""Career stats, rankings, head-to-head records, time to second game and mailing lists."""

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.functions.clock import timedelta_to_micros, to_micros
from gridfall.functions.moves import GRID_WIDTH
from gridfall.functions.values import normalize_contact, sums
from gridfall.operators.facts import appearances
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.operators.ranking import with_range_partitions
from gridfall.operators.records import nationalities
from gridfall.plans.games import read_game_facts
from gridfall.plans.reporting import read_profiles, single_game_player
from gridfall.registry import job
from gridfall.storage import (
    SUCCESS_MARKER_OPTIONS,
    find,
    create_version,
    resolve_output_folder,
    versions,
    write_file,
)

# Use RFC 4180 quoting, preserve whitespace and distinguish empty strings from nulls.
MAILING_LIST_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def compute_career_stats(games: DataFrame) -> DataFrame:
    """Compute each player's totals, distinct opponent count and most played opening column."""

    def build_opening_sort_key(column: int) -> Column:
        count = F.count_if(F.col("opened") & (F.col("initial_column") == column))
        return F.when(
            count > 0, F.struct((-count).alias("rarity"), F.lit(column).alias("column"))
        )

    favourite_opening = F.least(*map(build_opening_sort_key, range(GRID_WIDTH + 1)))[
        "column"
    ]
    return (
        appearances(games)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("game_count"),
            F.count_if("won").alias("wins"),
            F.count_if("lost").alias("losses"),
            F.count_if(F.isnull("winner")).alias("draws"),
            F.count_distinct("opponent").alias("opponent_count"),
            favourite_opening.alias("favourite_opening"),
            F.min("finished_at").alias("first_game_at"),
            F.max("finished_at").alias("last_game_at"),
        )
    )


def rank_top_players(
    games: DataFrame, profiles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top players by wins per nationality, breaking ties by fewer games, then by ID.

    Spark applies the rank limit in every task before the shuffle, so a large nationality sends
    only each task's top rows to the final sort.
    """
    totals = (
        appearances(games)
        .groupBy("player_id")
        .agg(F.count_if("won").alias("wins"), F.count("*").alias("game_count"))
    )
    rank_window = Window.partitionBy("nationality").orderBy(
        F.desc("wins"), "game_count", "player_id"
    )
    return (
        lookup_join(
            nationalities(profiles).where(F.isnotnull("nationality")),
            totals,
            ["player_id"],
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("nationality", "place", "player_id", "wins", "game_count")
    )


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Compute the head-to-head record and latest game for each unordered pair of players."""
    player_columns = ("first_player", "second_player")
    latest_game = F.max(F.struct("finished_at", "game_id", "winner"))
    return (
        games.withColumns(
            {
                "player_a": F.least(*player_columns),
                "player_b": F.greatest(*player_columns),
            }
        )
        .groupBy("player_a", "player_b")
        .agg(
            F.count("*").alias("game_count"),
            F.count_if(F.col("winner") == F.col("player_a")).alias("a_wins"),
            F.count_if(F.col("winner") == F.col("player_b")).alias("b_wins"),
            F.count_if(F.isnull("winner")).alias("draws"),
            latest_game["game_id"].alias("last_game_id"),
            latest_game["winner"].alias("last_winner"),
        )
    )


def compute_win_streaks(games: DataFrame) -> DataFrame:
    """Compute each player's longest and current win streak.

    A streak is identified by the running count of non-wins (gaps and islands). One player may have
    too many games for a single task, so games are range-partitioned into time-ordered chunks and
    streaks are numbered within each chunk. Each chunk emits only its first, longest and last
    streak; the first and last may continue in adjacent chunks.
    """
    chunk_key = ["player_id", "chunk"]
    chunk_window = Window.partitionBy(*chunk_key).orderBy("finished_at", "game_id")
    player_games = appearances(games).select(
        "player_id", "finished_at", "game_id", "won"
    )
    chunk_streaks = (
        with_range_partitions(player_games, ["player_id", "finished_at", "game_id"])
        .withColumn("run", F.count_if(~F.col("won")).over(chunk_window))
        .groupBy(*chunk_key, "run")
        .agg(
            F.count_if("won").alias("length"),
            F.min(F.when(F.col("won"), F.struct("finished_at", "game_id"))).alias(
                "start"
            ),
        )
    )

    streak = F.struct("run", "length", "start")
    longest_first = F.struct(-F.col("length"), "run")
    candidates = F.array_distinct(
        F.array(F.min(streak), F.min_by(streak, longest_first), F.max(streak))
    )
    cumulative_breaks = F.sum("breaks").over(
        Window.partitionBy("player_id").orderBy("chunk")
    )
    streaks = (
        chunk_streaks.groupBy(*chunk_key)
        .agg(candidates.alias("runs"), F.max("run").alias("breaks"))
        .withColumn("earlier_breaks", cumulative_breaks - F.col("breaks"))
        .select("player_id", "earlier_breaks", F.inline("runs"))
        .groupBy("player_id", (F.col("earlier_breaks") + F.col("run")).alias("run"))
        .agg(*sums("length"), F.min("start").alias("start"))
    )
    return streaks.groupBy("player_id").agg(
        F.max("length").alias("longest_streak"),
        F.min_by("start.game_id", longest_first).alias("streak_first_game"),
        F.max_by("length", "run").alias("current_streak"),
    )


def compute_second_game_survival(games: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of whole days from first to second game, by first game outcome.

    Players with no second game are `censored` at the latest finish time in the data. Each task
    emits at most two games per player, which avoids skew from the house player.
    """
    outcome = F.when(F.col("won"), "won").when(F.col("lost"), "lost").otherwise("drew")
    finished_micros = to_micros(F.col("finished_at")).alias("time")
    player_games = appearances(games).select(
        "player_id", "game_id", outcome.alias("outcome"), finished_micros
    )
    player_games, metrics = save_with_metrics(
        player_games, "appearances", end=F.max("time")
    )

    rank = F.row_number().over(
        Window.partitionBy("player_id").orderBy("time", "game_id")
    )
    has_returned = F.count("*") == 2
    end_micros = F.when(has_returned, F.max("time")).otherwise(
        F.lit(metrics["end"]).cast("bigint")
    )
    players = (
        player_games.withColumn("rank", rank)
        .where("rank <= 2")
        .groupBy("player_id")
        .agg(
            F.min_by("outcome", "rank").alias("first_outcome"),
            (end_micros - F.min("time")).alias("wait"),
            has_returned.alias("has_returned"),
        )
    )
    wait_days = F.expr(
        f"int(wait DIV {timedelta_to_micros(timedelta(days=1))}) AS wait_days"
    )
    outcome_window = Window.partitionBy("first_outcome")
    at_risk = F.sum(F.col("returned") + F.col("censored")).over(
        outcome_window.orderBy(F.desc("wait_days"))
    )
    survival_probability = F.product(1 - F.col("returned") / F.col("at_risk"))
    return (
        players.groupBy("first_outcome", wait_days)
        .agg(
            F.expr("count_if(has_returned) AS returned"),
            F.expr("count_if(NOT has_returned) AS censored"),
        )
        .select(
            "first_outcome",
            "wait_days",
            at_risk.alias("at_risk"),
            "returned",
            "censored",
        )
        .withColumn(
            "waiting_share",
            survival_probability.over(outcome_window.orderBy("wait_days")),
        )
    )


def deduplicate_by_email(audience: DataFrame) -> DataFrame:
    """Keep the first row in sort order for each normalized, non-empty email address."""
    sort_key = F.struct(
        "player_id", "player_outcome", F.isnull("nationality"), "nationality", "game_id"
    )
    return (
        audience.withColumn("email_address", normalize_contact(F.col("email_address")))
        .where(F.isnotnull("email_address"))
        .groupBy("email_address")
        .agg(F.min(sort_key).alias("first"))
        .select("email_address", "first.*")
        .select(
            "email_address", "player_id", "game_id", "nationality", "player_outcome"
        )
    )


def export_mailing_lists(recipients: DataFrame, folder: str) -> None:
    """Write a CSV export partitioned by outcome. Once complete, `get_current_export_path` returns it.

    Readers locate it via the `mailing_lists/current.json` manifest of its `folder` and `files`.
    """
    spark = recipients.sparkSession
    path = create_version(spark, f"{folder}/mailing_lists")
    writer = recipients.write.partitionBy("player_outcome").options(
        **MAILING_LIST_CSV_OPTIONS
    )
    writer.options(**SUCCESS_MARKER_OPTIONS).csv(path, mode="append")
    manifest = {
        "folder": path,
        "files": sorted(find(spark, path, "player_outcome=*/*.csv")),
    }
    write_file(
        spark,
        f"{folder}/mailing_lists/current.json",
        json.dumps(manifest, indent=1).encode(),
    )


def get_current_export_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete export, if any. Exports are replaced atomically."""
    latest_first = reversed(versions(spark, f"{folder}/mailing_lists"))
    return next((path for path in latest_first if find(spark, path, "_SUCCESS")), None)


@job
def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's career record across finished games."""
    return compute_career_stats(read_game_facts(spark, data_dir))


@job
def nationality_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten players by wins for each nationality."""
    return rank_top_players(
        read_game_facts(spark, data_dir), read_profiles(spark, data_dir)
    )


@job
def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the head-to-head record of every pair of players who have played each other."""
    return compute_head_to_head(read_game_facts(spark, data_dir))


@job
def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's longest and current win streak; a loss or a draw ends a streak."""
    return compute_win_streaks(read_game_facts(spark, data_dir))


@job
def time_to_second_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon new players finish a second game, to help time re-engagement emails."""
    return compute_second_game_survival(read_game_facts(spark, data_dir))


@job
def campaign_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export mailing lists of single-game players, deduplicated by email address."""
    recipients = save_table(
        deduplicate_by_email(single_game_player(spark, data_dir)), "recipients"
    )
    export_mailing_lists(recipients, resolve_output_folder(spark, folder, "campaign"))
    return recipients
