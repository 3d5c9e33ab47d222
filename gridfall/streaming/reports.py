"""Validation results and reports, updated incrementally from the stream of staged moves.

Late data is never dropped: a move that arrives days later can still invalidate its game, which is
then retracted. These jobs therefore use no watermarks, and their results don't depend on arrival
order or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridfall.functions.moves import is_invalid_move
from gridfall.functions.values import percent, sums
from gridfall.operators.gate import GAME_KEY, passes
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_table
from gridfall.operators.stored import BatchTable, UpsertTable
from gridfall.plans.reporting import UNPIVOT_OUTCOMES, FIRST_PLAYER_WINS, read_profiles
from gridfall.registry import job
from gridfall.schemas import QUALITY_FLAG_COLUMN
from gridfall.sources.tables import BATCH_BYTES, stream_table
from gridfall.storage import WorkFolder
from gridfall.streaming.job import StreamJob, deduplicate_within_batches
from gridfall.streaming.tallies import (
    PLAYER_CHANGE_SCHEMA,
    track_single_game_players,
    compute_player_changes,
    compute_game_player_changes,
)


class GameValidator(StreamJob):
    """Maintains each game's validation result, using three counters per game regardless of size."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            "game_id string, row_count bigint, bad_rows bigint, player_count bigint, "
            f"{QUALITY_FLAG_COLUMN} boolean"
        )
        self.verdicts = UpsertTable(spark, f"{self.folder}/verdicts", schema, GAME_KEY)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        moves = stream.where(F.isnotnull("game_id"))
        new_players = deduplicate_within_batches(
            moves.select("game_id", "player_id")
        ).dropDuplicates()
        updated_results = (
            moves.select("game_id", is_invalid_move().alias("is_bad"))
            .unionByName(new_players, allowMissingColumns=True)
            .groupBy("game_id")
            .agg(
                F.count("is_bad").alias("row_count"),
                F.count_if("is_bad").alias("bad_rows"),
                F.count("player_id").alias("player_count"),
            )
            .withColumn(QUALITY_FLAG_COLUMN, passes())
        )
        return {"verdicts": self.merging(updated_results, self.verdicts)}

    def result(self) -> DataFrame:
        return self.verdicts.read()


class OpeningReport(StreamJob):
    """Incrementally updates the opening column report by applying each batch's game deltas."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.report = BatchTable(
            spark,
            f"{self.folder}/report",
            "initial_column int, initial_column_game_count bigint, total_game_count bigint, "
            "percent_of_total decimal(5,2)",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        def is_first_player_win(wins: int, draws: int, *openings: int) -> bool:
            return wins > 0 and any(openings)

        changes = compute_game_player_changes(stream, is_first_player_win)
        return {"report": changes.writeStream.foreachBatch(self.absorb)}

    def absorb(self, changes: DataFrame, batch_id: int) -> None:
        count_col = "initial_column_game_count"
        with WorkFolder(self.spark, "changes") as temp_dir:
            winners = save_table(changes, "seats", temp_dir)
            changes_by_sign = (winners.where("sign < 0"), winners.where("sign > 0"))
            retractions, additions = (
                df.sparkSession.sql(FIRST_PLAYER_WINS, seats=df)
                for df in changes_by_sign
            )
            report = (
                self.report.read_latest(before=batch_id)
                .select("initial_column", count_col)
                .unionByName(retractions.withColumn(count_col, -F.col(count_col)))
                .unionByName(additions)
                .groupBy("initial_column")
                .agg(*sums(count_col))
                .where(F.col(count_col) > 0)
                .withColumn(
                    "total_game_count", F.sum(count_col).over(Window.partitionBy())
                )
                .withColumn("percent_of_total", percent(count_col, "total_game_count"))
            )
            self.report.write(batch_id, report)

    def result(self) -> DataFrame:
        return self.report.read_latest()


class MailingAudience(StreamJob):
    """Maintains the set of players with exactly one valid game, using a static `profiles` table.

    The first query tracks game state and appends a signed change record to `entries` whenever a
    player's participation in a valid game is added, updated or retracted. The second aggregates
    these records per player.
    """

    chained = True

    def __init__(
        self, spark: SparkSession, profiles: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        profiles_with_email = profiles.where(F.isnotnull("email_address"))
        self.contacts = save_table(
            profiles_with_email.select(
                "player_id", "email_address", "nationality"
            ).distinct(),
            "contacts",
        )
        self.audience = UpsertTable(
            spark,
            f"{self.folder}/audience",
            "player_id string, game_id string, email_address string, nationality string, "
            "player_outcome string",
            ["player_id"],
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        player_changes = self.spark.readStream.schema(PLAYER_CHANGE_SCHEMA).parquet(
            self.appended_folder("entries")
        )
        return {
            "entries": self.appending(compute_player_changes(stream), "entries"),
            "audience": track_single_game_players(
                player_changes
            ).writeStream.foreachBatch(self.absorb),
        }

    def absorb(self, players: DataFrame, batch_id: int) -> None:
        with WorkFolder(self.spark, "changes") as temp_dir:
            players = save_table(players, "players", temp_dir)
            single_game_players = players.where(F.isnotnull("game_id"))
            outcomes = single_game_players.selectExpr(
                "player_id", "game_id", UNPIVOT_OUTCOMES
            ).where("summaries > 0")
            self.audience.merge(
                batch_id,
                lookup_join(self.contacts, outcomes, ["player_id"]),
                delete=players,
            )

    def result(self) -> DataFrame:
        return self.audience.read()


def _stream_moves(spark: SparkSession, data_dir: str, batch_bytes: int) -> DataFrame:
    return stream_table(spark, data_dir, "game_moves", maxBytesPerTrigger=batch_bytes)


@job
def stream_game_gate(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate games incrementally; a late invalid row or third player invalidates a game."""
    return (
        GameValidator(spark, folder)
        .catch_up(_stream_moves(spark, data_dir, batch_bytes))
        .result()
    )


@job
def stream_winning_initial_column(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the opening column report, retracting games that become invalid."""
    return (
        OpeningReport(spark, folder)
        .catch_up(_stream_moves(spark, data_dir, batch_bytes))
        .result()
    )


@job
def stream_single_game_player(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the mailing audience of players with exactly one valid game."""
    job = MailingAudience(spark, read_profiles(spark, data_dir), folder)
    return job.catch_up(_stream_moves(spark, data_dir, batch_bytes)).result()
