"""Warehouse catalog: four layers, seven Parquet tables and six views registered in Spark."""

import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridfall.operators.lineage import save_table
from gridfall.operators.stored import BatchTable, create_empty_df
from gridfall.plans.reporting import GAME_PLAYER_STATS, VIEWS
from gridfall.schemas import QUALITY_FLAG_COLUMN, WAREHOUSE_SCHEMAS
from gridfall.session import computed_once
from gridfall.storage import (
    WorkFolder,
    get_or_create_version,
    find,
    create_version,
    qualify_path,
    versions,
)
from gridfall.warehouse.journal import Journal, get_active_loads

LAYERS = ("stage", "prepared", "error", "reporting")
TABLES = tuple(WAREHOUSE_SCHEMAS)
STAGING_TABLES = tuple(table for table in TABLES if table.startswith("stage."))
RELATIONS = (*TABLES, *(f"reporting.{view}" for view in VIEWS))
# Each feed's table name in the prepared and error layers.
TABLE_BY_FEED = {"games": "game_data", "players": "player_info"}

_SNAPSHOT = "snapshot"
_MALFORMED_LINES = "error.malformed_lines"


class Warehouse:
    """A warehouse stored under `root`. Concurrent writers are not supported.

    The constructor creates missing objects and registers existing data, so it can also reopen a
    warehouse in a session without a persistent metastore. Relations are identified by layer and
    name, e.g. `prepared.game_data`. `prefix` is prepended to each layer's database name so that
    multiple warehouses can share a catalog.

    The prepared and error tables have one partition per load, and the journal determines which
    loads are visible. Replacing and resetting are therefore metadata-only operations. Files from
    earlier runs are never deleted; `retired_folders` lists the unreferenced ones. Staging is
    partitioned by load and quality flag, so publishing reads each staged row once.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.prefix = prefix
        self._own_staging: set[str] = set()
        self._create_layers()
        for table in TABLES:
            self._create_table(table, get_or_create_version(spark, self._folder(table)))
        self._create_views()
        self._loads = {
            table: BatchTable(
                spark,
                get_or_create_version(spark, self._folder(table)),
                _table_schema(table),
            )
            for table in TABLES
            if table not in STAGING_TABLES
        }
        self.journal = Journal(spark, f"{self.root}/journal")
        self.reopen()

    @classmethod
    def private(cls, spark: SparkSession, root: str | None = None):
        """Create a warehouse with a unique database prefix, by default in a new work folder."""
        return cls(
            spark,
            root or WorkFolder(spark, "warehouse").path,
            f"w{uuid.uuid4().hex[:12]}_",
        )

    def sql_name(self, relation: str) -> str:
        return self.prefix + relation

    def table(self, relation: str) -> DataFrame:
        return self.spark.table(self.sql_name(relation)).drop("part")

    def row_counts(self, relations: Collection[str] = RELATIONS) -> DataFrame:
        """Return the `row_count` of each `relation`, queried through the catalog.

        Five views derive from the per-game player stats. They use different aggregates, so Spark
        would not reuse that subquery automatically. If any view is requested, the counts are
        therefore materialized eagerly, with the stats computed only once.
        """
        count_dfs = (
            self.table(name).selectExpr(
                f"'{name}' AS relation", "count(*) AS row_count"
            )
            for name in relations
        )
        row_counts_df = reduce(DataFrame.unionByName, count_dfs)
        if all(name in TABLES for name in relations):
            return row_counts_df
        player_stats_df = self.spark.sql(
            GAME_PLAYER_STATS.format(moves=self.sql_name("prepared.game_data"))
        )
        with computed_once(player_stats_df):
            return save_table(row_counts_df, "row_counts")

    def stage(self, table: str, rows: DataFrame) -> None:
        """Append rows with a `load_id` column to a staging table, which starts each run empty."""
        if table not in self._own_staging:
            self._restart_staging(table)
        rows.selectExpr(*self.table(table).columns).write.insertInto(
            self.sql_name(table)
        )

    def clear_staging(self, table: str) -> None:
        if table in self._own_staging:
            empty_df = create_empty_df(self.spark, _table_schema(table)).selectExpr(
                *self.table(table).columns
            )
            empty_df.write.insertInto(self.sql_name(table), overwrite=True)
        else:
            self._restart_staging(table)

    def write_load(self, table: str, rows: DataFrame, load_id: int) -> None:
        """Write a load's prepared or error rows. They are not visible until it is journaled."""
        self._loads[table].write(load_id, rows)

    def malformed_lines(self) -> BatchTable:
        """Return the table of raw lines that caused game loads to fail, one batch per load."""
        folder = get_or_create_version(self.spark, self._folder(_MALFORMED_LINES))
        return BatchTable(self.spark, folder, "load_id bigint, malformed_line string")

    def follow_journal(self, feed: str) -> None:
        """Sync the partitions of a feed's prepared and error tables with the journal.

        All snapshots share one partition, whose location is swapped in a single statement.
        Partitions appended to the old snapshot are dropped first, so readers never see a mix of
        old and new rows.
        """
        for table, expected in self._partitions(feed).items():
            name = self.sql_name(table)
            partition_rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            existing = {
                partition.removeprefix("part=") for (partition,) in partition_rows
            }
            if stale := existing - expected.keys():
                self.spark.sql(
                    f"ALTER TABLE {name} DROP {', '.join(map(_partition_clause, stale))}"
                )
            if _SNAPSHOT in existing and _SNAPSHOT in expected:
                location = _quote_sql_string(expected[_SNAPSHOT])
                self.spark.sql(
                    f"ALTER TABLE {name} {_partition_clause(_SNAPSHOT)} SET LOCATION {location}"
                )
            if missing := expected.keys() - existing:
                clauses = (
                    f"{_partition_clause(part)} LOCATION {_quote_sql_string(expected[part])}"
                    for part in missing
                )
                self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")

    def reopen(self) -> None:
        """Start a run by applying journal entries committed by other or interrupted writers."""
        self._own_staging.clear()
        self.journal.refresh()
        for feed in TABLE_BY_FEED:
            self.follow_journal(feed)

    def reset(self) -> None:
        """Empty all seven tables and reset the load history, preserving schemas and views."""
        self.journal.start_over()
        create_version(self.spark, self._folder(_MALFORMED_LINES))
        self.reopen()
        for table in STAGING_TABLES:
            self.clear_staging(table)

    def retired_folders(self) -> list[str]:
        """List the folders no table references. They are safe to delete when no load is running."""
        self.journal.refresh()
        active_folders = {
            folder
            for feed in TABLE_BY_FEED
            for partitions in self._partitions(feed).values()
            for folder in partitions.values()
        }
        written_folders = {
            folder
            for batch_table in self._loads.values()
            for folder in batch_table.attempt_folders()
        }
        versioned_folders = map(
            self._folder, ("journal", _MALFORMED_LINES, *STAGING_TABLES)
        )
        old_versions = {
            version
            for folder in versioned_folders
            for version in versions(self.spark, folder)[:-1]
        }
        return sorted(old_versions | (written_folders - active_folders))

    def _partitions(self, feed: str) -> dict[str, dict[str, str]]:
        """Return the expected partition locations for a feed's prepared and error tables."""
        successful_loads = self.journal.successful(feed)
        name = TABLE_BY_FEED[feed]
        loads_by_table = {
            f"prepared.{name}": {
                _SNAPSHOT if load.replace_existing else str(load.load_id): load
                for load in get_active_loads(successful_loads)
                if load.passed_rows
            },
            f"error.{name}": {
                str(load.load_id): load
                for load in successful_loads
                if load.rejected_rows
            },
        }
        partitions = {}
        for table, loads in loads_by_table.items():
            folders = self._loads[table].folders()
            partitions[table] = {
                part: folders[load.load_id] for part, load in loads.items()
            }
        return partitions

    def _restart_staging(self, table: str) -> None:
        """Recreate a staging table in a new, empty folder that this run can safely overwrite."""
        # The table is external, so dropping it removes the partition metadata but keeps the files.
        self.spark.sql(f"DROP TABLE {self.sql_name(table)}")
        self._create_table(table, create_version(self.spark, self._folder(table)))
        self._own_staging.add(table)

    def _folder(self, relation: str) -> str:
        return f"{self.root}/{relation.replace('.', '/')}"

    def _create_layers(self) -> None:
        for layer in LAYERS:
            name = self.prefix + layer
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} "
                f"COMMENT {_quote_sql_string(self.root)} LOCATION {_quote_sql_string(self._folder(layer))}"
            )
            if self.spark.catalog.getDatabase(name).description != self.root:
                raise ValueError(f"The database {name} doesn't belong to {self.root}")

    def _create_table(self, table: str, folder: str) -> None:
        partition_columns = "part string"
        if table in STAGING_TABLES:
            partition_columns = (
                f"load_id, {QUALITY_FLAG_COLUMN}"
                if QUALITY_FLAG_COLUMN in _table_schema(table)
                else "load_id"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({_table_schema(table)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({partition_columns}) "
            f"LOCATION {_quote_sql_string(folder)}"
        )
        if table in STAGING_TABLES and find(self.spark, folder, "load_id=*"):
            self.spark.catalog.recoverPartitions(self.sql_name(table))

    def _create_views(self) -> None:
        moves_table = self.sql_name("prepared.game_data")
        sources = {
            "moves": moves_table,
            "seats": f"({GAME_PLAYER_STATS.format(moves=moves_table)})",
            "players": self.sql_name("prepared.player_info"),
            "player_details": self.sql_name("reporting.player_details"),
        }
        for view, statement in VIEWS.items():
            name = self.sql_name(f"reporting.{view}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {statement.format(**sources)}"
            )


def _table_schema(table: str) -> str:
    return f"{WAREHOUSE_SCHEMAS[table]}, load_id bigint"


def _partition_clause(part: str) -> str:
    return f"PARTITION (part = {_quote_sql_string(part)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
