"""Streaming ingestion of move files and player pages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridfall.operators.gate import flag_game_validity, split_moves_by_validity
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.operators.records import (
    contact_columns,
    flag_record_validity,
    split_records_by_validity,
    explode_pages,
)
from gridfall.operators.stored import BatchTable, UpsertTable
from gridfall.registry import job
from gridfall.schemas import (
    MOVE_FIELDS,
    RAW_MOVE_SCHEMA,
    TIMESTAMP_COLUMN,
    TYPED_MOVE_SCHEMA,
    WAREHOUSE_SCHEMAS,
)
from gridfall.sources.move_files import (
    PART_SUFFIX,
    file_id_columns,
    malformed_line_message,
    read_move_files,
    logical_file_path,
)
from gridfall.sources.tables import BATCH_BYTES, stream_table
from gridfall.storage import WorkFolder, escape_glob
from gridfall.streaming.job import StreamJob

log = logging.getLogger(__name__)


def stream_landing_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the `path` of each new file under `folder` without reading its content.

    Files must appear atomically, for example by being renamed into place. A folder of parts counts
    as one file.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .load(folder, maxFilesPerTrigger=files_per_batch)
        .where(F.regexp_extract("path", PART_SUFFIX, 1).isin("", "0"))
        .select(logical_file_path("path").alias("path"))
    )


class MoveFileLoader(StreamJob):
    """Streaming job that appends each file from `stream_landing_files` as a separate load.

    Games are validated per file. A file with any malformed line is quarantined: it is listed in
    `set_aside`, those lines are stored in full in `malformed`, and it adds no rows to other tables.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.prepared, self.errors, self.set_aside, self.malformed = (
            BatchTable(spark, f"{self.folder}/{name}", f"source_file string, {schema}")
            for name, schema in (
                ("prepared", TYPED_MOVE_SCHEMA),
                ("error", RAW_MOVE_SCHEMA),
                ("set_aside", "reason string"),
                ("malformed", "malformed_line string"),
            )
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"loads": stream.writeStream.foreachBatch(self.absorb)}

    def absorb(self, files: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(file.path) for file in files.collect()]
        if not paths:
            return
        lines = read_move_files(self.spark, paths).withColumn(
            "source_file", logical_file_path("source_file")
        )
        reason = F.min(malformed_line_message())
        with WorkFolder(self.spark, "staging") as staging_dir:
            staged, metrics = save_with_metrics(
                lines, "lines", staging_dir, fault=reason
            )
            if metrics["fault"]:
                log.error(
                    "Setting files of batch %d aside: %s", batch_id, metrics["fault"]
                )
                malformed = self.malformed.write(
                    batch_id, staged.where(F.isnotnull("malformed_line"))
                )
                corrupt_files = malformed.groupBy("source_file").agg(
                    reason.alias("reason")
                )
                quarantined_files = self.set_aside.write(batch_id, corrupt_files)
                staged = lookup_join(staged, quarantined_files, ["source_file"], "anti")
            flagged = save_table(
                flag_game_validity(staged, ("source_file", "game_id")),
                "marked",
                staging_dir,
            )
            valid_moves, invalid_moves = split_moves_by_validity(flagged)
            self.errors.write(batch_id, invalid_moves)
            self.prepared.write(batch_id, valid_moves)

    def result(self) -> DataFrame:
        return self.prepared.read().select(*file_id_columns(), *MOVE_FIELDS)


class PlayerUpserts(StreamJob):
    """Upserts each player's latest contact data from staged pages, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            "player_id string, nationality string, email_address string, "
            "updated_at timestamp_ntz, record_count bigint"
        )
        self.players = UpsertTable(
            spark, f"{self.folder}/players", schema, ["player_id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_records, invalid_records = split_records_by_validity(
            flag_record_validity(explode_pages(stream))
        )
        latest = F.max(
            F.struct(
                F.col(TIMESTAMP_COLUMN).alias("updated_at"),
                "nationality",
                "email_address",
            )
        )
        player_updates = (
            valid_records.where(F.isnotnull("player_id"))
            .withColumns(contact_columns())
            .groupBy("player_id")
            .agg(latest.alias("latest"), F.count("*").alias("record_count"))
            .select("player_id", "latest.*", "record_count")
        )
        return {
            "players": self.merging(player_updates, self.players),
            "error": self.appending(invalid_records.drop("place"), "error"),
        }

    def result(self) -> DataFrame:
        return self.players.read()

    def errors(self) -> DataFrame:
        return self.read_appended("error", WAREHOUSE_SCHEMAS["error.player_info"])


@job
def stream_upsert_players(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert players from a stream of JSON pages, quarantining invalid records."""
    pages = stream_table(
        spark, data_dir, "player_blobs", maxBytesPerTrigger=batch_bytes
    )
    return PlayerUpserts(spark, folder).catch_up(pages).result()
