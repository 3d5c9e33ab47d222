"""Parquet tables that are written in numbered batches.

Each write attempt gets a new folder, and readers use the latest attempt with a _SUCCESS marker.
A job that derives batch n from earlier batches is therefore idempotent: it can be interrupted and
rerun without losing or duplicating rows, and readers never see a partial batch.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridfall.operators.joins import lookup_join
from gridfall.storage import SUCCESS_MARKER_OPTIONS, find


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


class BatchTable:
    """A table whose batches are either incremental appends or full snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        # Cache of committed batch folders, complete for all batches below `_known_before`.
        self._known: dict[int, str] = {}
        self._known_before = -math.inf

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write `rows` as the given batch and return a DataFrame over the written files."""
        attempts = (
            _parse_batch_and_attempt(folder)[1]
            for folder in self.attempt_folders(batch)
        )
        path = f"{self.path}/batch={batch}/attempt={max(attempts, default=0) + 1}"
        rows.selectExpr(*self.columns).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            path
        )
        self._known[batch] = path
        return self.spark.read.schema(self.schema).parquet(path)

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the committed batch numbers below `before`, in ascending order.

        A job that advances one batch at a time lists the full table once, then only the last batch.
        """
        if before == self._known_before + 1:
            self._known |= self._complete(self._known_before)
        elif before > self._known_before:
            self.folders()
        if before < math.inf:
            self._known_before = before
        return sorted(batch for batch in self._known if batch < before)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch number in the `batch` column."""
        schema = f"{self.schema}, batch bigint"
        if not batches:
            return create_empty_df(self.spark, schema)
        folders = self._known if self._known.keys() >= set(batches) else self.folders()
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(folders[batch] for batch in batches)).drop("attempt")

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches below `before`."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_latest(self, before: float = math.inf) -> DataFrame:
        """Read the latest batch below `before`, or return an empty DataFrame if there is none."""
        return self.read_batches(self.batches(before)[-1:]).drop("batch")

    def folders(self) -> dict[int, str]:
        """Return the folder of each committed batch, in ascending batch order."""
        self._known = self._complete("*")
        return dict(self._known)

    def _complete(self, batch: int | str) -> dict[int, str]:
        markers = find(self.spark, self.path, f"batch={batch}/attempt=*/_SUCCESS")
        committed = sorted(
            (marker.removesuffix("/_SUCCESS") for marker in markers),
            key=_parse_batch_and_attempt,
        )
        return {_parse_batch_and_attempt(folder)[0]: folder for folder in committed}

    def attempt_folders(self, batch: int | str = "*") -> list[str]:
        """List the attempt folders, committed or not, for one batch or for all batches."""
        return find(self.spark, self.path, f"batch={batch}/attempt=*")


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A merge writes only the changed keys, so its cost scales with the batch size, not the table size.
    Readers apply the changes on top of the latest snapshot, and every `compact_after` merges are
    compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 30,
    ):
        self.key = list(key)
        self.compact_after = compact_after
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._changes = BatchTable(
            spark, f"{path}/changes", f"{schema}, is_deletion boolean"
        )

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Replace the table contents by writing `rows` as a new snapshot."""
        self._snapshots.write(batch, rows)

    def merge(
        self, batch: int, rows: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose keys appear in `rows` or `delete`, then insert `rows`."""
        _, change_batches = self._parts(batch)
        if len(change_batches) >= self.compact_after:
            self.replace(change_batches[-1], self.read(batch))
        changes = rows.withColumn("is_deletion", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.key, F.lit(True).alias("is_deletion"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(batch, changes)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table state after applying all batches below `before`."""
        snapshot_batches, change_batches = self._parts(before)
        snapshot = self._snapshots.read_batches(snapshot_batches)
        changes = self._changes.read_batches(change_batches)
        latest_per_key = changes.groupBy(*self.key).agg(F.max("batch").alias("batch"))
        if len(change_batches) > 1:
            changes = lookup_join(changes, latest_per_key, [*self.key, "batch"], "semi")
        upserts = changes.where(~F.col("is_deletion")).drop("is_deletion")
        unchanged = lookup_join(
            snapshot, latest_per_key.drop("batch"), self.key, "anti"
        )
        return unchanged.unionByName(upserts).drop("batch")

    def _parts(self, before: float) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the changes after it."""
        snapshot_batches = self._snapshots.batches(before)[-1:]
        lower_bound = max(snapshot_batches, default=-math.inf)
        return snapshot_batches, [
            batch for batch in self._changes.batches(before) if batch > lower_bound
        ]


def _parse_batch_and_attempt(attempt_folder: str) -> tuple[int, int]:
    batch, attempt = re.search(
        r"/batch=(-?\d+)/attempt=(\d+)$", attempt_folder
    ).groups()
    return int(batch), int(attempt)
