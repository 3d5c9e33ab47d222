"""Base class and shared utilities for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridfall.operators.stored import UpsertTable
from gridfall.session import session_settings
from gridfall.storage import make_folder, resolve_output_folder

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Polling interval during `catch_up`, since a query only retains progress for its recent batches.
_CHECK_SECONDS = 5


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints in `folder`.

    A job that reuses the folder of a previous run resumes from its checkpoints. If no folder is
    given, a new work folder is used.
    """

    # Whether elapsed time alone can produce output, which requires no-data micro-batches.
    emits_on_silence = False
    # Whether each query reads the previous one's output, so `catch_up` must run them sequentially.
    chained = False

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder, "stream")

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers for `stream`, keyed by query name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the queries in the background, for instance with `processingTime="1 minute"`."""
        return self._start(self.writers(stream), **trigger)

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available data, then stop. Raises if the watermark dropped any late rows."""
        writers = self.writers(stream)
        for group in (
            [dict([item]) for item in writers.items()] if self.chained else [writers]
        ):
            self._await(self._start(group, availableNow=True))
        return self

    def _start(
        self, writers: dict[str, DataStreamWriter], **trigger: object
    ) -> list[StreamingQuery]:
        with session_settings(self.spark, self._unset_defaults()):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger or {"processingTime": "0 seconds"})
                .start()
                for name, writer in writers.items()
            ]

    def _await(self, queries: list[StreamingQuery]) -> None:
        try:
            finished = False
            while not finished:
                finished = all(
                    [query.awaitTermination(_CHECK_SECONDS) for query in queries]
                )
                if dropped := sum(map(rows_dropped, queries)):
                    raise RuntimeError(
                        f"{dropped} rows were lost: the feed arrived out of order"
                    )
        finally:
            for query in queries:
                query.stop()

    def appending(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Return a writer that appends rows exactly once to a Parquet table in the job's folder."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )

    def appended_folder(self, table_name: str) -> str:
        """Create and return the output folder of `appending`, so readers can start before it."""
        return make_folder(self.spark, f"{self.folder}/{table_name}")

    def read_appended(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table_name}")

    def merging(self, aggregated_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
        """Return a writer that upserts each micro-batch's updated aggregates into `table`."""
        writer = aggregated_df.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: table.merge(batch_id, batch_df)
        )

    def _unset_defaults(self) -> dict[str, str]:
        """Return the default streaming settings that are not already set on the session."""
        defaults = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.emits_on_silence
            ),
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
        return {
            name: v
            for name, v in defaults.items()
            if self.spark.conf.get(name, None) is None
        }


def rows_dropped(query: StreamingQuery) -> int:
    """Return the number of late rows dropped by the watermark in a query's recent batches."""
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsDroppedByWatermark for op in operators)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch of a stream, ahead of `dropDuplicates`.

    Streaming deduplication has no map-side combine, so without this step a heavily duplicated row
    would cause skew and overload a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
