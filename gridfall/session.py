"""Utilities for building and configuring Spark sessions."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from threading import RLock
from typing import TypeVar
from weakref import WeakKeyDictionary, WeakSet
from zipfile import ZipFile

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridfall.operators.stored import create_empty_df
from gridfall.storage import unique_path, write_file

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
BLOOM_BITS_PER_KEY = 16
# Use a shuffled hash join to avoid sorting when the build-side partitions are within this size.
HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **HASH_JOIN_SETTINGS,
    # Jobs share most of their stages, so cache generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Datasets are small in local mode, so small partitions are needed to keep all cores busy.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.enabled": "false",
}

_settings_locks: WeakKeyDictionary = WeakKeyDictionary()
_contexts_with_package: WeakSet = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the cluster's configuration."""
    builder = SparkSession.builder.appName("gridfall").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    zip_path = unique_path(spark, package_dir.name) + ".zip"
    write_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def run_concurrently(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each decorator holds one copy of the job's local properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit.

    Settings are session-wide, so a per-session lock serializes these blocks across threads.
    """
    with _settings_locks.setdefault(spark, RLock()):
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query. Use for steps that save their results."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {key: "true"})


def bloom_filtered_joins(
    spark: SparkSession, key_count: int
) -> AbstractContextManager[None]:
    """Configure Bloom filtering for a selective inner join with a saved table of `key_count` keys.

    Spark drops non-matching rows before the shuffle using a Bloom filter capped at 8 MB. It only
    builds the filter if the table scan has a comparison predicate. Compressed file sizes understate
    the table size, so broadcasting is left to adaptive query execution, which sees the actual size.
    """
    bloom_prefix = "spark.sql.optimizer.runtime.bloomFilter"
    num_items = max(key_count, 1)
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    settings = {
        adaptive_key: spark.conf.get(adaptive_key, None) or spark.conf.get(static_key),
        static_key: "-1",
        f"{bloom_prefix}.applicationSideScanSizeThreshold": "0",
        # A larger table would saturate the Bloom filter and make it ineffective.
        f"{bloom_prefix}.creationSideThreshold": "256m",
        f"{bloom_prefix}.expectedNumItems": str(num_items),
        f"{bloom_prefix}.numBits": str(BLOOM_BITS_PER_KEY * num_items),
    }
    return session_settings(spark, settings)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[None]:
    """Persist `rows` to executor disks and unpersist on exit.

    Spark uses the cache for any query that contains the same plan, even inside a view, and
    recomputes partitions if their executor is lost.
    """
    cache_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, cache_settings):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Materialize eagerly so concurrent readers don't each compute the uncached partitions.
        rows.count()
        yield
    finally:
        rows.unpersist()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark`, overriding `settings` only in the new one."""
    new_session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for name, value in {**dict(inherited_settings), **settings}.items():
        if new_session.conf.isModifiable(name) or not name.startswith("spark."):
            new_session.conf.set(name, value)
    return new_session


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to `spark`."""
    return create_empty_df(spark, rows.schema.toDDL()).union(rows)


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session without auto-broadcast, for loops that join new tables in every iteration.

    Broadcasts pass through the driver. Spark checks each one against the threshold separately, by
    compressed size, so over many iterations their total would far exceed that threshold.
    """
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(spark, settings | HASH_JOIN_SETTINGS)


def create_non_adaptive_session(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Create a session without AQE, for a long chain of similar stages of known size and no skew.

    Adaptive query execution has nothing to optimize there, but would replan after every stage.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return clone_session(spark, settings)
