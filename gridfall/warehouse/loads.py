"""Load a feed: stage and validate its rows, publish the valid ones and quarantine the rest.

Every load is applied exactly once. Its valid and rejected rows are written to new folders that no
table references yet. One journal entry commits both, and the tables are then synced with the
journal. Partial writes are therefore never visible, and a snapshot replaces the old rows only
after it is committed.

Pending loads are staged together in one pass, validated independently, and then published
sequentially in load order.

Corrupt input or an unreachable source fails the load. The failure is logged and journaled, and the
load is retried only on request. Any other error is not journaled, so the next run retries the
load; the error is raised after the other feeds have been published.
"""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.moves import has_uncastable_number
from gridfall.operators.gate import flag_game_validity, split_moves_by_validity
from gridfall.operators.lineage import save_table
from gridfall.operators.records import (
    InvalidPageCounter,
    flag_record_validity,
    split_records_by_validity,
    explode_pages,
)
from gridfall.schemas import QUALITY_FLAG_COLUMN
from gridfall.session import HASH_JOIN_SETTINGS, run_concurrently, session_settings
from gridfall.sources.move_files import malformed_line_message
from gridfall.sources.service import Fetch, http_get
from gridfall.storage import WorkFolder
from gridfall.warehouse.catalog import Warehouse
from gridfall.warehouse.deliveries import (
    LOAD_GAME_KEY,
    Delivery,
    LoadMetricsObserver,
    filter_by_loads,
    read_move_delivery,
    read_page_delivery,
    with_load_timestamp,
)
from gridfall.warehouse.journal import (
    LOADED,
    Load,
    LoadRecord,
    ValidationResult,
    with_load_id,
)

log = logging.getLogger(__name__)

LOADS_PER_PASS = 16
# Let staging tasks stream rows instead of buffering them for two sorts: one for the join with the
# quality flags and one for the partitioned write. Spark falls back to sorting once all writers are
# in use, so allow one more writer than the number of (load, quality flag) partitions in a pass.
_UNSORTED_STAGING_SETTINGS = {
    **HASH_JOIN_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": str(2 * LOADS_PER_PASS + 1),
}


class Feed(ABC):
    """A data source and its target tables.

    The source is either a location or a DataFrame of parsed, timestamped rows.
    """

    name: str
    # The last staging table holds the flagged rows.
    staging: tuple[str, ...]
    prepared: str
    error: str

    def __init__(self, source: str | Sequence[str] | DataFrame):
        self.source = source

    def stage(
        self, warehouse: Warehouse, loads: Sequence[Load]
    ) -> dict[int, ValidationResult]:
        """Stage and validate the rows of `loads`, and return the results by load id."""
        if isinstance(self.source, DataFrame):
            (load,) = loads
            return self.validate(
                warehouse, with_load_id(self.source, load.load_id), loads
            )
        delivery = self.open(warehouse.spark, loads)
        failures = {
            load_id: ValidationResult(failure=reason)
            for load_id, reason in delivery.failures.items()
        }
        delivered_loads = [load for load in loads if load.load_id not in failures]
        return failures | (
            self.receive(warehouse, delivery.rows, delivered_loads)
            if delivered_loads
            else {}
        )

    def receive(
        self, warehouse: Warehouse, df: DataFrame, loads: Sequence[Load]
    ) -> dict[int, ValidationResult]:
        """Add load timestamps to a delivery's rows, then validate and stage them."""
        return self.validate(warehouse, with_load_timestamp(df, loads), loads)

    def _stage_verdicts(
        self, warehouse: Warehouse, flagged_df: DataFrame, loads: Sequence[Load]
    ) -> dict[int, ValidationResult]:
        observer = LoadMetricsObserver(
            loads,
            passed=F.col(QUALITY_FLAG_COLUMN),
            rejected=~F.col(QUALITY_FLAG_COLUMN),
        )
        warehouse.stage(self.staging[-1], observer.attach(flagged_df))
        return {
            load_id: ValidationResult(row.passed, row.rejected)
            for load_id, row in observer.readings().items()
        }

    @abstractmethod
    def open(self, spark: SparkSession, loads: Sequence[Load]) -> Delivery:
        """Read the input for `loads` from the source location."""

    @abstractmethod
    def validate(
        self, warehouse: Warehouse, df: DataFrame, loads: Sequence[Load]
    ) -> dict[int, ValidationResult]:
        """Stage timestamped rows with a quality flag; count passed and rejected rows per load."""

    @abstractmethod
    def route(self, flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split flagged rows into DataFrames for the prepared and error tables."""


class GameFeed(Feed):
    """Feed of move files, read by `deliveries.read_move_delivery`.

    A malformed line fails its load and is saved to the warehouse's `malformed_lines`. With `strict`,
    an empty or out-of-range number also fails the load, instead of only routing its game to the
    error table.
    """

    name = "games"
    staging = ("stage.game_data",)
    prepared = "prepared.game_data"
    error = "error.game_data"

    def __init__(self, source: str | DataFrame, strict: bool = False):
        super().__init__(source)
        self.strict = strict

    def open(self, spark: SparkSession, loads: Sequence[Load]) -> Delivery:
        return read_move_delivery(spark, self.source, loads)

    def receive(
        self, warehouse: Warehouse, df: DataFrame, loads: Sequence[Load]
    ) -> dict[int, ValidationResult]:
        """Materialize the input as Parquet in one scan, then validate loads that parsed cleanly."""
        error_message = malformed_line_message()
        is_malformed = F.isnotnull("malformed_line")
        if self.strict:
            error_message = F.coalesce(
                error_message, F.when(has_uncastable_number(), "uncastable number")
            )
        observer = LoadMetricsObserver(loads, error_message, malformed=is_malformed)
        with WorkFolder(warehouse.spark, "parsed") as folder:
            parsed_df = save_table(observer.attach(df), "lines", folder)
            failures = {
                load_id: ValidationResult(
                    failure=row.fault, malformed_lines=row.malformed
                )
                for load_id, row in observer.readings().items()
                if row.fault
            }
            for load_id in (
                load_id
                for load_id, result in failures.items()
                if result.malformed_lines
            ):
                malformed_df = parsed_df.where(
                    is_malformed & (F.col("load_id") == load_id)
                )
                warehouse.malformed_lines().write(load_id, malformed_df)
            parsed_loads = [load for load in loads if load.load_id not in failures]
            results = (
                super().receive(
                    warehouse, filter_by_loads(parsed_df, parsed_loads), parsed_loads
                )
                if parsed_loads
                else {}
            )
        return failures | results

    def validate(
        self, warehouse: Warehouse, df: DataFrame, loads: Sequence[Load]
    ) -> dict[int, ValidationResult]:
        return self._stage_verdicts(
            warehouse, flag_game_validity(df, LOAD_GAME_KEY), loads
        )

    def route(self, flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_moves_by_validity(flagged_df)


class PlayerFeed(Feed):
    """Feed of player pages, read by `deliveries.read_page_delivery`."""

    name = "players"
    staging = ("stage.player_blobs", "stage.player_info")
    prepared = "prepared.player_info"
    error = "error.player_info"

    def __init__(
        self, source: str | Sequence[str] | DataFrame, fetch: Fetch = http_get
    ):
        super().__init__(source)
        self.fetch = fetch

    def open(self, spark: SparkSession, loads: Sequence[Load]) -> Delivery:
        return read_page_delivery(spark, self.source, loads, self.fetch)

    def validate(
        self, warehouse: Warehouse, df: DataFrame, loads: Sequence[Load]
    ) -> dict[int, ValidationResult]:
        warehouse.stage("stage.player_blobs", df)
        pages_df = filter_by_loads(warehouse.table("stage.player_blobs"), loads)
        invalid_page_counter = InvalidPageCounter()
        flagged_df = flag_record_validity(
            explode_pages(pages_df, counter=invalid_page_counter)
        )
        results = self._stage_verdicts(warehouse, flagged_df, loads)
        invalid_page_counter.warn()
        return results

    def route(self, flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_records_by_validity(flagged_df)


def run_loads(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    loads: Sequence[Load],
    retain_staging: bool = False,
    loads_per_pass: int = LOADS_PER_PASS,
    retry_failed: bool = False,
) -> list[LoadRecord]:
    """Run each load for each feed in the given order and return their latest journal records.

    Feeds succeed or fail independently. Loads already in the journal are skipped, but with
    `retry_failed`, unsuccessful loads are retried with their original timestamps. With
    `retain_staging`, the flagged rows of all loads in this call are kept for inspection.
    """
    warehouse.reopen()
    journal = warehouse.journal

    def is_pending(feed: Feed, load: Load) -> bool:
        last_attempt = journal.find(feed.name, load)
        return last_attempt is None or (retry_failed and last_attempt.status != LOADED)

    loads = [journal.as_first_attempted(load) for load in loads]
    pending_loads = {
        feed: [load for load in loads if is_pending(feed, load)] for feed in feeds
    }
    errors: dict[Feed, Exception] = {}
    for offset in range(0, max([1, *map(len, pending_loads.values())]), loads_per_pass):
        batch = {
            feed: pending_loads[feed][offset:][:loads_per_pass]
            for feed in feeds
            if feed not in errors
        }
        errors |= _run_pass(warehouse, batch, loads)
        if not retain_staging:
            staging_tables = (table for feed in batch for table in feed.staging)
            run_concurrently(
                partial(warehouse.clear_staging, table) for table in staging_tables
            )
    if errors:
        raise next(iter(errors.values()))
    return [journal.find(feed.name, load) for load in loads for feed in feeds]


def refresh(
    spark: SparkSession,
    root: str,
    moves: str,
    players: str | Sequence[str],
    loads: Iterable[Load] | None = None,
    prefix: str = "",
) -> Warehouse:
    """Replace the games and then the players of the warehouse at `root` with full snapshots.

    Defaults to a single full refresh with the current timestamp. If scheduled `loads` are given,
    only those with `replace_existing` are run.
    """
    warehouse = Warehouse(spark, root, prefix)
    snapshots = (
        [Load.now()]
        if loads is None
        else [load for load in loads if load.replace_existing]
    )
    run_loads(warehouse, [GameFeed(moves), PlayerFeed(players)], snapshots)
    return warehouse


def _run_pass(
    warehouse: Warehouse,
    pending_loads: dict[Feed, list[Load]],
    load_order: Sequence[Load],
) -> dict[Feed, Exception]:
    """Stage each feed's loads, publish them in `load_order`, and return staging errors by feed."""
    errors = {}

    def stage_feed(feed: Feed) -> dict[int, ValidationResult]:
        start_time = time.monotonic()
        try:
            results = (
                feed.stage(warehouse, pending_loads[feed])
                if pending_loads[feed]
                else {}
            )
        except Exception as error:
            log.exception("Staging the %s broke off", feed.name)
            errors[feed] = error
            return {}
        elapsed_seconds = time.monotonic() - start_time
        log.info(
            "Fetched and staged %d loads of %s in %.1f s",
            len(results),
            feed.name,
            elapsed_seconds,
        )
        return results

    with session_settings(warehouse.spark, _UNSORTED_STAGING_SETTINGS):
        feed_results = run_concurrently(
            partial(stage_feed, feed) for feed in pending_loads
        )
    for load in load_order:
        for feed, results in zip(pending_loads, feed_results):
            if load.load_id in results:
                _publish(warehouse, feed, load, results[load.load_id])
    return errors


def _publish(
    warehouse: Warehouse, feed: Feed, load: Load, result: ValidationResult
) -> None:
    load_label = f"Load {load.load_id} of {feed.name}"
    valid_df, rejected_df = feed.route(
        filter_by_loads(warehouse.table(feed.staging[-1]), [load])
    )
    writes = []
    if result.failure:
        log.error("%s failed: %s", load_label, result.failure)
    if result.rejected_rows:
        log.warning("%s rejected %d rows", load_label, result.rejected_rows)
        writes.append(
            partial(warehouse.write_load, feed.error, rejected_df, load.load_id)
        )
    if result.passed_rows:
        writes.append(
            partial(warehouse.write_load, feed.prepared, valid_df, load.load_id)
        )
    run_concurrently(writes)
    warehouse.journal.add(feed.name, load, result)
    warehouse.follow_journal(feed.name)
