"""Audits of scheduled game loads. Each audit reads all archived deliveries at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.functions.moves import (
    PLAYERS_PER_GAME,
    has_uncastable_number,
    cast_numeric_fields,
)
from gridfall.functions.values import sums, map_lookup
from gridfall.operators.gate import (
    GAME_KEY,
    validate_games,
    validate_games_from_seats,
    get_valid_moves,
    aggregate_seats,
)
from gridfall.operators.joins import salted_lookup_join
from gridfall.operators.lineage import save_table
from gridfall.registry import job
from gridfall.schemas import MOVE_FIELDS, QUALITY_FLAG_COLUMN, TIMESTAMP_COLUMN
from gridfall.sources.move_files import parse_archived_lines
from gridfall.sources.tables import read_table, table_path
from gridfall.warehouse.deliveries import (
    LOAD_GAME_KEY,
    find_malformed_loads,
    filter_by_loads,
    read_move_delivery,
    with_load_timestamp,
)
from gridfall.warehouse.journal import Load, read_schedule, get_active_loads


def diff_snapshots(moves: DataFrame, loads: Sequence[Load]) -> DataFrame:
    """Return the games added, removed or changed by each full snapshot in the successful `loads`.

    A valid row counts toward the "after" side of its own load, if that load is a snapshot, and the
    "before" side of the next snapshot. Counting both sides per distinct move compares the games as
    multisets.
    """
    snapshot_ids = [load.load_id for load in loads if load.replace_existing]
    next_snapshot_by_load = {
        previous_load.load_id: load.load_id
        for index, load in enumerate(loads)
        if load.replace_existing
        for previous_load in get_active_loads(loads[:index])
    }
    unpivot_expr = F.expr(
        "stack(2, next, 1L, 0L, own, 0L, 1L) AS (load_id, rows_before, rows_after)"
    )
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    change_type = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("changed")
    )
    return (
        get_valid_moves(filter_by_loads(moves, loads), LOAD_GAME_KEY)
        .withColumn(
            "own", F.when(F.col("load_id").isin(snapshot_ids), F.col("load_id"))
        )
        .withColumn(
            "next", map_lookup(F.col("load_id"), next_snapshot_by_load).cast("bigint")
        )
        .select(*MOVE_FIELDS, unpivot_expr)
        .where(F.isnotnull("load_id"))
        .groupBy("load_id", *MOVE_FIELDS)
        .agg(*sums("rows_before", "rows_after"))
        .groupBy(*LOAD_GAME_KEY)
        .agg(
            *sums("rows_before", "rows_after"),
            F.bool_or(rows_before != rows_after).alias("differs"),
        )
        .where("differs")
        .select(
            *LOAD_GAME_KEY, change_type.alias("change_type"), rows_before, rows_after
        )
    )


def recover_games(moves: DataFrame, loads: Sequence[Load]) -> DataFrame:
    """Return the distinct moves of games invalid in one load but valid with `loads` combined."""
    moves = (
        filter_by_loads(moves, loads)
        .select("load_id", *MOVE_FIELDS)
        .where(F.isnotnull("game_id"))
    )
    candidates = (
        validate_games(moves, LOAD_GAME_KEY)
        .groupBy("game_id")
        .agg(
            *sums("row_count", "bad_rows"),
            F.bool_and(QUALITY_FLAG_COLUMN).alias(QUALITY_FLAG_COLUMN),
        )
        .where(f"NOT {QUALITY_FLAG_COLUMN} AND bad_rows = 0")
        .select("game_id", "row_count")
    )
    combined_moves = save_table(
        salted_lookup_join(moves, candidates, GAME_KEY).distinct(), "pooled_moves"
    )
    recovered_moves = with_load_timestamp(get_valid_moves(combined_moves), loads)
    return recovered_moves.groupBy(*MOVE_FIELDS).agg(
        F.min(TIMESTAMP_COLUMN).alias(TIMESTAMP_COLUMN)
    )


def find_reused_ids(moves: DataFrame, loads: Sequence[Load]) -> DataFrame:
    """Find game ids that pass validation in more than one of `loads` and classify the reuse."""
    moves = filter_by_loads(moves, loads)
    reused_games = (
        validate_games(moves, LOAD_GAME_KEY)
        .where(QUALITY_FLAG_COLUMN)
        .select(*LOAD_GAME_KEY, "row_count")
        .withColumn("load_count", F.count("*").over(Window.partitionBy("game_id")))
        .where(F.col("load_count") > 1)
    )
    player_count = F.count_distinct("player_id")
    is_resent = F.count_distinct("load_id", "move_number") > F.count_distinct(
        "move_number"
    )
    reuse_type = F.when(player_count > PLAYERS_PER_GAME, "conflict").when(
        is_resent, "resent"
    )
    return (
        salted_lookup_join(
            moves.withColumns(cast_numeric_fields()), reused_games, LOAD_GAME_KEY
        )
        .groupBy("game_id", "load_count")
        .agg(
            F.count("*").alias("row_count"),
            player_count.alias("player_count"),
            reuse_type.otherwise("continued").alias("finding"),
        )
    )


def validate_loads_strictly(move_lines: DataFrame) -> DataFrame:
    """Return the outcome and passed/rejected row counts of each archived load in strict mode.

    A malformed line or an uncastable number aborts the load. Rows with a null game id are treated
    as one game. If that game is invalid, it cannot be isolated and every row in the load is
    rejected. If it is valid, it passes only when no other game fails.
    """
    moves = parse_archived_lines(move_lines).withColumn(
        "uncastable", has_uncastable_number()
    )
    error_flags = {name: F.bool_or(name) for name in ("malformed", "uncastable")}
    game_players = aggregate_seats(
        moves.withColumn("malformed", F.isnotnull("malformed_line")),
        LOAD_GAME_KEY,
        **error_flags,
    )
    is_valid = (F.col("bad_rows") == 0) & (F.col("player_count") == PLAYERS_PER_GAME)
    outcome = (
        F.when(error_flags["malformed"], "malformed")
        .when(error_flags["uncastable"], "uncastable")
        .when(F.bool_or(F.isnull("game_id") & ~is_valid), "all_rejected")
    )
    valid_row_count = F.when(F.bool_and(is_valid), F.sum("row_count")).otherwise(
        F.sum(F.when(F.col(QUALITY_FLAG_COLUMN), F.col("row_count")))
    )
    load_results = (
        validate_games_from_seats(game_players, LOAD_GAME_KEY, **error_flags)
        .groupBy("load_id")
        .agg(
            outcome.alias("outcome"),
            valid_row_count.alias("passing"),
            *sums("row_count"),
        )
    )
    passed_rows = map_lookup(
        F.col("outcome"), {"checked": F.col("passing"), "all_rejected": 0}
    )
    return (
        move_lines.select("load_id")
        .distinct()
        .join(load_results, "load_id", "left")
        .fillna({"outcome": "checked", "passing": 0, "row_count": 0})
        .select(
            "load_id",
            "outcome",
            passed_rows.alias("passed_rows"),
            (F.col("row_count") - passed_rows).alias("rejected_rows"),
        )
    )


def _read_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Load]]:
    """Return the parsed rows of all scheduled loads and the list of successful loads."""
    schedule = read_schedule(spark, data_dir)
    delivery = read_move_delivery(spark, table_path(data_dir, "move_lines"), schedule)
    failures = find_malformed_loads(delivery.rows) | delivery.failures
    return delivery.rows, [load for load in schedule if load.load_id not in failures]


@job
def strict_game_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived load in strict mode, where some errors fail the entire load."""
    return validate_loads_strictly(read_table(spark, data_dir, "move_lines"))


@job
def game_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the games that each full snapshot adds, removes or changes in the prepared table."""
    return diff_snapshots(*_read_deliveries(spark, data_dir))


@job
def recover_split_games(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recover games that were quarantined only because their moves were split across loads."""
    moves, loads = _read_deliveries(spark, data_dir)
    return save_table(
        recover_games(moves, get_active_loads(loads)), "recovered_games", folder
    )


@job
def reused_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report game ids stored by multiple loads. In a 'conflict', a win has no unique loser."""
    moves, loads = _read_deliveries(spark, data_dir)
    return find_reused_ids(moves, get_active_loads(loads))
