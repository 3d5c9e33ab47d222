"""Load definitions and the persistent journal that records the result of each load attempt."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.operators.stored import BatchTable
from gridfall.sources.tables import read_table
from gridfall.storage import get_or_create_version, create_version

LOADED = "loaded"
FAILED = "failed"
UNREACHABLE = "unreachable"


class SourceOutage(str):
    """A failure reason that indicates an unreachable source rather than invalid data."""


@dataclass(frozen=True)
class Load:
    """One run of the loader: a full snapshot if `replace_existing`, otherwise an append."""

    load_id: int
    started_at: datetime
    replace_existing: bool

    @classmethod
    def now(cls, replace_existing: bool = True) -> "Load":
        """Create an ad hoc load whose timestamp and id come from the current UTC time."""
        start = datetime.now(timezone.utc)
        return cls(
            int(start.timestamp() * 1e6), start.replace(tzinfo=None), replace_existing
        )


@dataclass(frozen=True)
class ValidationResult:
    """Passed and rejected row counts, or the failure reason, for one load of one feed."""

    passed_rows: int = 0
    rejected_rows: int = 0
    failure: str | None = None
    malformed_lines: int = 0

    @property
    def status(self) -> str:
        if isinstance(self.failure, SourceOutage):
            return UNREACHABLE
        return FAILED if self.failure else LOADED


@dataclass(frozen=True)
class LoadRecord(Load):
    """The result of one load attempt for a feed, with the feed's table row counts afterwards."""

    entry: int
    feed: str
    status: str
    passed_rows: int
    rejected_rows: int
    failure: str | None
    prepared_rows: int
    error_rows: int
    attempt_number: int
    malformed_lines: int


_JOURNAL_COLUMNS = {
    "load_id": "bigint",
    "started_at": "timestamp_ntz",
    "replace_existing": "boolean",
    "entry": "bigint",
    "feed": "string",
    "status": "string",
    "passed_rows": "bigint",
    "rejected_rows": "bigint",
    "failure": "string",
    "prepared_rows": "bigint",
    "error_rows": "bigint",
    "attempt_number": "int",
    "malformed_lines": "bigint",
}

AnyLoad = TypeVar("AnyLoad", bound=Load)


def read_schedule(spark: SparkSession, data_dir: str) -> list[Load]:
    """Return the scheduled loads in execution order. The table has one row per run."""
    loads = (
        Load(**row.asDict())
        for row in read_table(spark, data_dir, "load_runs").collect()
    )
    return sorted(loads, key=lambda load: (load.started_at, load.load_id))


def get_active_loads(successful_loads: Sequence[AnyLoad]) -> list[AnyLoad]:
    """Return the latest snapshot and all later appends. The input must be in load order."""
    snapshot_indexes = (
        index for index, load in enumerate(successful_loads) if load.replace_existing
    )
    return list(successful_loads[max(snapshot_indexes, default=0) :])


def with_load_id(df: DataFrame, load_id: int | None) -> DataFrame:
    return df.withColumn("load_id", F.lit(load_id).cast("bigint"))


class Journal:
    """A Parquet commit log with one row per finished attempt. Recording a load commits it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = self._current_table()
        self._records: list[LoadRecord] = []

    def refresh(self) -> None:
        """Reload the records from storage. Call this before looking up or adding records."""
        self._table = self._current_table()
        rows = self.read().collect() if self._table.batches() else ()
        self._records = sorted(
            (LoadRecord(*row) for row in rows), key=lambda r: r.entry
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def find(self, feed: str, load: Load) -> LoadRecord | None:
        """Return the latest attempt for a load, if any."""
        return _get_latest_attempts(self._records, feed).get(load.load_id)

    def successful(self, feed: str) -> list[LoadRecord]:
        """Return the successful loads. A retried load keeps the position of its first attempt."""
        return _get_successful_loads(self._records, feed)

    def as_first_attempted(self, load: Load) -> Load:
        """Return the load with the timestamp and write mode of its first attempt, if any."""
        first_attempt = next(
            (record for record in self._records if record.load_id == load.load_id), load
        )
        return Load(
            first_attempt.load_id,
            first_attempt.started_at,
            first_attempt.replace_existing,
        )

    def add(self, feed: str, load: Load, result: ValidationResult) -> None:
        previous = self.find(feed, load)
        record = LoadRecord(
            **asdict(load),
            **asdict(result),
            entry=len(self._records),
            feed=feed,
            status=result.status,
            attempt_number=previous.attempt_number + 1 if previous else 1,
            prepared_rows=0,
            error_rows=0,
        )
        successful_loads = _get_successful_loads([*self._records, record], feed)
        record = replace(
            record,
            prepared_rows=sum(
                r.passed_rows for r in get_active_loads(successful_loads)
            ),
            error_rows=sum(r.rejected_rows for r in successful_loads),
        )
        select_list = ", ".join(
            f"CAST(:{name} AS {data_type}) AS {name}"
            for name, data_type in _JOURNAL_COLUMNS.items()
        )
        params = {**asdict(record), "started_at": load.started_at.isoformat()}
        self._table.write(
            record.entry, self._spark.sql(f"SELECT {select_list}", params)
        )
        self._records.append(record)

    def start_over(self) -> None:
        """Reset the journal by creating a new, empty version."""
        create_version(self._spark, self._folder)
        self.refresh()

    def _current_table(self) -> BatchTable:
        schema = ", ".join(map(" ".join, _JOURNAL_COLUMNS.items()))
        return BatchTable(
            self._spark, get_or_create_version(self._spark, self._folder), schema
        )


def _get_latest_attempts(
    records: Sequence[LoadRecord], feed: str
) -> dict[int, LoadRecord]:
    return {record.load_id: record for record in records if record.feed == feed}


def _get_successful_loads(records: Sequence[LoadRecord], feed: str) -> list[LoadRecord]:
    return [
        record
        for record in _get_latest_attempts(records, feed).values()
        if record.status == LOADED
    ]
