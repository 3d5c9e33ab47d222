"""Incrementally merged tables, in contrast to the prepared tables, which overwrite or append.

Each store's `merge` validates the given loads in a single pass and then applies them in order. A
load's position in the schedule is its batch number, which makes reapplying it idempotent. `folder`
is where a job stores its tables and defaults to a new work folder.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.clock import timestamp_ntz_literal
from gridfall.operators.gate import (
    flag_game_validity,
    get_valid_moves,
    get_valid_game_players,
    split_moves_by_validity,
    aggregate_seats,
)
from gridfall.operators.lineage import save_table
from gridfall.operators.records import details_as_json, extract_valid_profiles
from gridfall.operators.stored import BatchTable, UpsertTable
from gridfall.plans.reporting import NATIONALITY_PARTICIPATION
from gridfall.registry import job
from gridfall.schemas import WAREHOUSE_SCHEMAS
from gridfall.session import run_concurrently
from gridfall.sources.move_files import malformed_line_message
from gridfall.sources.tables import read_table, table_path
from gridfall.storage import WorkFolder, resolve_output_folder
from gridfall.warehouse.deliveries import (
    LOAD_GAME_KEY,
    LoadMetricsObserver,
    find_malformed_loads,
    filter_by_loads,
    read_move_delivery,
    read_page_delivery,
    with_load_timestamp,
)
from gridfall.warehouse.journal import (
    Load,
    read_schedule,
    get_active_loads,
    with_load_id,
)

log = logging.getLogger(__name__)

_CONTACT_SCHEMA = "nationality string, email_address string"


def get_latest_profiles(pages_df: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest valid record per load and player, skipping null IDs."""
    return (
        extract_valid_profiles(pages_df)
        .where(F.isnotnull("player_id"))
        .withColumn("details", details_as_json())
        .groupBy("load_id", "player_id")
        .agg(F.max_by(F.struct(*columns), F.struct("page", "place")).alias("profile"))
        .select("load_id", "player_id", "profile.*")
    )


class GameStore:
    """Stores each game's moves from the latest delivery in which the game passed validation."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        moves_schema = WAREHOUSE_SCHEMAS["prepared.game_data"]
        error_schema = WAREHOUSE_SCHEMAS["error.game_data"]
        self.moves = UpsertTable(spark, f"{folder}/moves", moves_schema, ["game_id"])
        self.errors = BatchTable(spark, f"{folder}/rejected_moves", error_schema)

    def merge(
        self, source_path: str, loads: Sequence[Load], first_batch: int = 1
    ) -> None:
        """Upsert each load's valid games and quarantine the invalid ones."""
        delivery = read_move_delivery(self.spark, source_path, loads)
        observer = LoadMetricsObserver(loads, malformed_line_message())
        flagged_df = observer.attach(
            flag_game_validity(with_load_timestamp(delivery.rows, loads), LOAD_GAME_KEY)
        )
        with WorkFolder(self.spark, "staging") as staging:
            staged_df = save_table(flagged_df, "moves", staging)
            failures = observer.failures() | delivery.failures
            for batch, load in _select_successful_loads(loads, failures, first_batch):
                valid_df, invalid_df = split_moves_by_validity(
                    filter_by_loads(staged_df, [load])
                )
                writes = ((self.moves.merge, valid_df), (self.errors.write, invalid_df))
                run_concurrently(partial(write, batch, df) for write, df in writes)


class CurrentPlayers:
    """Stores the latest profile for each player."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        schema = f"player_id string, {_CONTACT_SCHEMA}, details string, updated_at timestamp_ntz"
        self.players = UpsertTable(spark, f"{folder}/players", schema, ["player_id"])

    def merge(
        self, source_path: str, loads: Sequence[Load], first_batch: int = 1
    ) -> None:
        """Upsert each load's players. A full snapshot also deletes players missing from it."""
        delivery = read_page_delivery(self.spark, source_path, loads)
        profiles_df = get_latest_profiles(
            delivery.rows, "nationality", "email_address", "details"
        )
        with WorkFolder(self.spark, "staging") as staging:
            staged_df = save_table(profiles_df, "profiles", staging)
            for batch, load in _select_successful_loads(
                loads, delivery.failures, first_batch
            ):
                updates_df = filter_by_loads(staged_df, [load]).withColumn(
                    "updated_at", timestamp_ntz_literal(load.started_at)
                )
                write = (
                    self.players.replace
                    if load.replace_existing
                    else self.players.merge
                )
                write(batch, updates_df)


class ContactHistory:
    """SCD Type 2 history of player nationality and email address, one row per validity period."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        schema = (
            f"player_id string, version_number int, {_CONTACT_SCHEMA}, "
            "valid_from timestamp_ntz, valid_to timestamp_ntz"
        )
        merge_key = ["player_id", "version_number"]
        self.versions = UpsertTable(
            spark, f"{folder}/player_history", schema, merge_key
        )

    def merge(
        self, source_path: str, loads: Sequence[Load], first_batch: int = 1
    ) -> None:
        """For each load, close the versions it changes or deletes and insert the new versions."""
        delivery = read_page_delivery(self.spark, source_path, loads)
        contacts_df = get_latest_profiles(delivery.rows, "nationality", "email_address")
        with WorkFolder(self.spark, "staging") as staging:
            staged_df = save_table(contacts_df, "contacts", staging)
            for batch, load in _select_successful_loads(
                loads, delivery.failures, first_batch
            ):
                history_df = self.versions.read(before=batch)
                self.versions.merge(
                    batch,
                    compute_scd2_changes(
                        history_df, filter_by_loads(staged_df, [load]), load
                    ),
                )


def compute_scd2_changes(
    history_df: DataFrame, contacts_df: DataFrame, load: Load
) -> DataFrame:
    """Return the closed and new SCD Type 2 versions that result from loading `contacts_df`."""
    if not load.replace_existing:
        history_df = history_df.join(contacts_df, "player_id", "semi")
    contact = F.struct("nationality", "email_address")
    load_timestamp = timestamp_ntz_literal(load.started_at)
    latest_version = F.max(
        F.struct("version_number", contact.alias("known"), "valid_from", "valid_to")
    )
    joined_df = (
        history_df.groupBy("player_id")
        .agg(latest_version.alias("latest"))
        .select("player_id", "latest.*")
        .join(
            contacts_df.select("player_id", contact.alias("delivered")),
            "player_id",
            "full",
        )
    )
    is_current = F.isnotnull("version_number") & F.isnull("valid_to")
    is_in_source = F.isnotnull("delivered")
    has_changed = ~F.col("known").eqNullSafe(F.col("delivered"))
    closed_version = F.struct(
        "version_number", "known.*", "valid_from", load_timestamp.alias("valid_to")
    )
    new_version = F.struct(
        (F.coalesce("version_number", F.lit(0)) + 1).alias("version_number"),
        "delivered.*",
        load_timestamp.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    changes = F.array(
        F.when(
            is_current & has_changed & (is_in_source | F.lit(load.replace_existing)),
            closed_version,
        ),
        F.when(is_in_source & (has_changed | ~is_current), new_version),
    )
    return joined_df.select("player_id", F.inline(F.array_compact(changes)))


class ParticipationHistory:
    """Stores a snapshot of the nationality report after each load.

    Only the data the report needs is stored per load: the players in each valid game and their
    nationalities. Each snapshot is computed from the loads that are active at that point.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.seats, self.nationals, self.reports = (
            BatchTable(spark, f"{folder}/{name}", schema)
            for name, schema in (
                ("seats", "game_id string, player_id string"),
                ("nationals", "player_id string, nationality string"),
                (
                    "participation_by_load",
                    "load_id bigint, nationality string, game_count bigint",
                ),
            )
        )

    def update(
        self, moves_path: str, players_path: str, schedule: Sequence[Load]
    ) -> None:
        """Ingest the loads in the full `schedule` that have no report yet and write their reports."""
        loads_by_batch = dict(enumerate(schedule, start=1))
        first_pending = min(
            loads_by_batch.keys() - self.reports.batches(), default=None
        )
        if first_pending is None:
            return
        feeds = ((self._add_seats, moves_path), (self._add_nationals, players_path))
        run_concurrently(
            partial(ingest, path, schedule[first_pending - 1 :], first_pending)
            for ingest, path in feeds
        )
        run_concurrently(
            partial(self._report, batch, loads_by_batch)
            for batch in loads_by_batch
            if batch >= first_pending
        )

    def _add_seats(
        self, source_path: str, loads: Sequence[Load], first_batch: int
    ) -> None:
        delivery = read_move_delivery(self.spark, source_path, loads)
        game_players_df = get_valid_game_players(
            aggregate_seats(delivery.rows, LOAD_GAME_KEY), LOAD_GAME_KEY
        )
        failures = find_malformed_loads(delivery.rows) | delivery.failures
        self._store(
            self.seats,
            game_players_df,
            _select_successful_loads(loads, failures, first_batch),
        )

    def _add_nationals(
        self, source_path: str, loads: Sequence[Load], first_batch: int
    ) -> None:
        delivery = read_page_delivery(self.spark, source_path, loads)
        profiles_df = extract_valid_profiles(delivery.rows)
        self._store(
            self.nationals,
            profiles_df,
            _select_successful_loads(loads, delivery.failures, first_batch),
        )

    def _store(
        self, table: BatchTable, df: DataFrame, loads: list[tuple[int, Load]]
    ) -> None:
        with WorkFolder(self.spark, "staging") as staging:
            staged_df = save_table(
                df.select("load_id", *table.columns), "rows", staging
            )
            run_concurrently(
                partial(table.write, batch, filter_by_loads(staged_df, [load]))
                for batch, load in loads
            )

    def _report(self, batch: int, loads_by_batch: Mapping[int, Load]) -> None:
        def read_active_batches(table: BatchTable) -> DataFrame:
            batch_by_load = {
                loads_by_batch[number]: number
                for number in table.batches(before=batch + 1)
            }
            return table.read_batches(
                [batch_by_load[load] for load in get_active_loads(list(batch_by_load))]
            )

        inputs = {
            "seats": read_active_batches(self.seats),
            "player_details": read_active_batches(self.nationals),
        }
        report_df = self.spark.sql(NATIONALITY_PARTICIPATION, **inputs)
        self.reports.write(
            batch, with_load_id(report_df, loads_by_batch[batch].load_id)
        )


def _select_successful_loads(
    loads: Sequence[Load], failures: Mapping[int, str], first_batch: int
) -> list[tuple[int, Load]]:
    """Log the failed loads and return (batch number, load) pairs for the successful ones."""
    for load_id, reason in failures.items():
        log.error("Load %d failed: %s", load_id, reason)
    return [
        (batch, load)
        for batch, load in enumerate(loads, first_batch)
        if load.load_id not in failures
    ]


@job
def upsert_games(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert new and corrected games into the first season's, without duplicating resent games."""
    store = GameStore(spark, resolve_output_folder(spark, folder, "games"))
    store.moves.replace(0, get_valid_moves(read_table(spark, data_dir, "game_moves")))
    store.merge(table_path(data_dir, "move_lines"), read_schedule(spark, data_dir))
    return store.moves.read()


@job
def upsert_players(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain one current profile per player across the scheduled loads."""
    store = CurrentPlayers(spark, resolve_output_folder(spark, folder, "players"))
    store.merge(table_path(data_dir, "player_pages"), read_schedule(spark, data_dir))
    return store.players.read()


@job
def player_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the nationality and email address history that an overwrite load would discard."""
    history = ContactHistory(spark, resolve_output_folder(spark, folder, "history"))
    history.merge(table_path(data_dir, "player_pages"), read_schedule(spark, data_dir))
    return history.versions.read()


@job
def participation_by_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Snapshot the nationality report after each load, whether it overwrites, appends or fails."""
    history = ParticipationHistory(
        spark, resolve_output_folder(spark, folder, "participation")
    )
    source_paths = (
        table_path(data_dir, name) for name in ("move_lines", "player_pages")
    )
    history.update(*source_paths, read_schedule(spark, data_dir))
    return history.reports.read()
