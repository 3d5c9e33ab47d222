"""Jobs that load a warehouse from a folder of feed tables and report on its contents.

`root` is the warehouse location. If omitted, each job creates its own warehouse in a work folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.values import alias_columns
from gridfall.operators.lineage import save_table
from gridfall.operators.records import contact_columns, detail_keys, details_as_json
from gridfall.registry import job
from gridfall.schemas import TIMESTAMP_COLUMN
from gridfall.sources.tables import read_table, table_path
from gridfall.warehouse.catalog import TABLES, Warehouse
from gridfall.warehouse.journal import Load, read_schedule
from gridfall.warehouse.loads import Feed, GameFeed, PlayerFeed, run_loads

_STAGED_TABLES = {GameFeed: "game_moves", PlayerFeed: "player_blobs"}
_ARCHIVES = {GameFeed: "move_lines", PlayerFeed: "player_pages"}


def _load_staged_snapshot(
    warehouse: Warehouse, data_dir: str, *feed_types: type[Feed]
) -> Warehouse:
    """Load the staged feeds as one snapshot, preserving their timestamps and the staging data."""
    feeds = [
        feed_type(read_table(warehouse.spark, data_dir, _STAGED_TABLES[feed_type]))
        for feed_type in feed_types
    ]
    run_loads(warehouse, feeds, [Load.now()], retain_staging=True)
    return warehouse


def run_schedule(
    warehouse: Warehouse, data_dir: str, *feed_types: type[Feed]
) -> Warehouse:
    """Run the scheduled loads from the archived downloads."""
    feeds = [
        feed_type(table_path(data_dir, _ARCHIVES[feed_type]))
        for feed_type in feed_types
    ]
    run_loads(warehouse, feeds, read_schedule(warehouse.spark, data_dir))
    return warehouse


def _as_documents(records: DataFrame) -> DataFrame:
    return records.select(
        "player_id", detail_keys(), details_as_json(), TIMESTAMP_COLUMN
    )


@job
def create_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create the warehouse, load the staged feeds and return row counts per table and view."""
    warehouse = _load_staged_snapshot(
        Warehouse.private(spark, root), data_dir, GameFeed, PlayerFeed
    )
    layer = F.substring_index("relation", ".", 1)
    return warehouse.row_counts().select(
        layer.alias("layer"),
        F.substring_index("relation", ".", -1).alias("relation"),
        F.when(layer == "reporting", "view").otherwise("table").alias("kind"),
        "row_count",
    )


@job
def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reset an isolated warehouse; return each table's row count before and after."""
    warehouse = _load_staged_snapshot(
        Warehouse.private(spark), data_dir, GameFeed, PlayerFeed
    )
    before_df = save_table(
        warehouse.row_counts(TABLES).toDF("relation", "rows_before"), "row_counts"
    )
    warehouse.reset()
    return before_df.join(
        warehouse.row_counts(TABLES).toDF("relation", "rows_after"), "relation"
    )


@job
def route_games(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Route the staged moves to the prepared and error tables; return the prepared moves."""
    warehouse = _load_staged_snapshot(
        Warehouse.private(spark, root), data_dir, GameFeed
    )
    return warehouse.table(GameFeed.prepared).drop("load_id")


@job
def route_players(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split staged records into extracted profiles and raw rejected records; return both layers."""
    warehouse = _load_staged_snapshot(
        Warehouse.private(spark, root), data_dir, PlayerFeed
    )

    def read_layer(layer: str) -> DataFrame:
        records = _as_documents(warehouse.table(f"{layer}.player_info"))
        return records.select(F.lit(layer).alias("layer"), "*")

    return read_layer("prepared").unionByName(read_layer("error"))


@job
def load_players(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the scheduled player loads and return the resulting prepared profiles."""
    warehouse = run_schedule(Warehouse.private(spark, root), data_dir, PlayerFeed)
    return warehouse.table(PlayerFeed.prepared).select(
        "player_id",
        *alias_columns(contact_columns()),
        details_as_json(),
        TIMESTAMP_COLUMN,
    )


@job
def quarantined_moves(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the scheduled game loads and return rejected moves, which persist across snapshots."""
    warehouse = run_schedule(Warehouse.private(spark, root), data_dir, GameFeed)
    return warehouse.table(GameFeed.error).drop("load_id")


@job
def quarantined_players(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the scheduled player loads and return the full rejected records for repair."""
    warehouse = run_schedule(Warehouse.private(spark, root), data_dir, PlayerFeed)
    return _as_documents(warehouse.table(PlayerFeed.error))
