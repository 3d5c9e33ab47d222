"""Tests for warehouse loads, failure handling, crash recovery, reopening and resets."""

from collections import Counter
from datetime import timedelta
from urllib.error import HTTPError, URLError

import pytest
from pyspark.errors import PySparkException

from gridfall.definitions import build_definition_sql
from gridfall.sources.download import download_move_file
from gridfall.sources.service import NO_RESPONSE_STATUS
from gridfall.sources.tables import table_path
from gridfall.warehouse.catalog import TABLES, Warehouse
from gridfall.warehouse.jobs import run_schedule
from gridfall.warehouse.journal import (
    FAILED,
    LOADED,
    UNREACHABLE,
    Journal,
    Load,
    read_schedule,
)
from gridfall.warehouse.loads import GameFeed, PlayerFeed, run_loads
from gridfall.warehouse.merges import ContactHistory, ParticipationHistory
from tests.compare import assert_matches_sql
from tests.feeds import (
    NOON,
    changed,
    csv_text,
    fake_service,
    game,
    page,
    make_player_record,
    collect_sorted,
)
from tests.test_sources import make_fake_urlopen


def load(load_id: int, replace: bool) -> Load:
    return Load(load_id, NOON + timedelta(days=load_id), replace)


def count_rows_by_game_id(warehouse: Warehouse, table: str) -> dict[str, int]:
    return Counter(
        game_id for (game_id,) in collect_sorted(warehouse.table(table), "game_id")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.private(spark, f"{tmp_path}/ware house")


@pytest.fixture
def deliver(tmp_path):
    """Return a factory that writes one move file per load ID, from 1, and returns their feed."""

    def write_move_files(*rows_per_load: list[tuple], **options) -> GameFeed:
        for load_id, rows in enumerate(rows_per_load, start=1):
            (tmp_path / f"{load_id}.csv").write_text(csv_text(rows))
        return GameFeed(f"{tmp_path}/{{load_id}}.csv", **options)

    return write_move_files


def test_snapshots_overwrite_and_rejected_rows_accumulate(warehouse, deliver, caplog):
    invalid_game = game("bad", "a", "a")
    feed = deliver(
        game("old", "a", "b") + invalid_game,
        game("new", "a", "b") + invalid_game,
        game("new", "a", "b"),
    )
    run_loads(
        warehouse,
        [feed],
        [load(1, True), load(2, True), load(3, False)],
        loads_per_pass=2,
    )
    assert count_rows_by_game_id(warehouse, feed.prepared) == {"new": 14}
    assert count_rows_by_game_id(warehouse, feed.error) == {"bad": 14}
    assert count_rows_by_game_id(warehouse, "stage.game_data") == {}
    assert "Load 2 of games rejected 7 rows" in caplog.text


def test_malformed_or_missing_input_leaves_tables_unchanged(warehouse, deliver, caplog):
    overflow_game = changed(game("3", "a", "b"), 0, grid_column="9" * 11)
    feed = deliver(
        game("1", "a", "b"),
        [*game("2", "a", "a"), ("short",)],
        overflow_game,
        strict=True,
    )
    records = run_loads(
        warehouse, [feed], [load(load_id, True) for load_id in (1, 2, 3, 4)]
    )
    assert [(r.status, r.failure, r.prepared_rows, r.error_rows) for r in records] == [
        (LOADED, None, 7, 0),
        (FAILED, "malformed line 'short'", 7, 0),
        (FAILED, "uncastable number", 7, 0),
        (FAILED, "nothing was delivered", 7, 0),
    ]
    assert (
        count_rows_by_game_id(warehouse, feed.prepared),
        count_rows_by_game_id(warehouse, feed.error),
    ) == ({"1": 7}, {})
    assert "Load 2 of games failed" in caplog.text


def test_download_http_error_fails_the_load(warehouse, monkeypatch):
    def raise_forbidden(spark, url):
        raise HTTPError(url, 403, "Forbidden", None, None)

    monkeypatch.setattr(
        "gridfall.warehouse.deliveries.download_move_file", raise_forbidden
    )
    (record,) = run_loads(
        warehouse, [GameFeed("https://files.example/moves.csv")], [load(1, True)]
    )
    assert record.failure == "HTTP Error 403: Forbidden"


def test_service_error_keeps_previous_profiles_and_does_not_block_games(
    warehouse, deliver
):
    responses = {
        "https://players.example/1": [
            (200, page(make_player_record("a"), ["data"])),
            (200, "[]"),
            (500, ""),
        ],
        "https://players.example/2": [
            (200, page(make_player_record("b"))),
            (500, ""),
            (200, "[]"),
        ],
    }
    player_feed = PlayerFeed(
        "https://players.example/{load_id}", fake_service(responses)
    )
    game_feed = deliver(game("1", "a", "b"), game("2", "a", "b"))
    records = run_loads(
        warehouse, [game_feed, player_feed], [load(1, True), load(2, True)]
    )
    assert [r.failure for r in records] == [
        None,
        None,
        None,
        "realm 0 stops at page 1: http_error",
    ]
    audience_df = warehouse.table("reporting.single_game_player")
    assert collect_sorted(audience_df, "player_id", "game_id") == [("a", "2")]


@pytest.fixture
def players(tmp_path) -> PlayerFeed:
    (tmp_path / "page.json").write_text(page(make_player_record("a")))
    return PlayerFeed(f"{tmp_path}/page.json")


def test_unreachable_game_feed_is_recorded_and_does_not_block_players(
    warehouse, players, monkeypatch
):
    def failing_download(spark, url):
        if "down" in url:
            raise URLError("no route")
        return download_move_file(
            spark, url, open_url=make_fake_urlopen(b"h\n1,a,1,1,\n", lost_bytes=3)
        )

    monkeypatch.setattr(
        "gridfall.warehouse.deliveries.download_move_file", failing_download
    )
    expected_reasons = {
        "https://down.example/moves.csv": "no route",
        "https://cut.example/moves.csv": "broke off",
        f"{warehouse.root}/none.parquet": "is absent",
    }
    for load_id, (source, reason) in enumerate(expected_reasons.items(), start=1):
        game_record, _ = run_loads(
            warehouse, [GameFeed(source), players], [load(load_id, False)]
        )
        assert game_record.status == UNREACHABLE and reason in game_record.failure
        assert warehouse.table(players.prepared).count() == load_id


def test_service_timeout_is_recorded_as_unreachable(warehouse):
    unresponsive_feed = PlayerFeed(
        "https://players.example", lambda url: (NO_RESPONSE_STATUS, "timed out")
    )
    (record,) = run_loads(warehouse, [unresponsive_feed], [load(1, True)])
    assert (record.status, record.failure) == (UNREACHABLE, "timed out")


def test_unexpected_error_is_raised_after_healthy_feed_is_published(warehouse, players):
    with pytest.raises(Exception, match="nowhere"):
        run_loads(warehouse, [GameFeed("nowhere://moves"), players], [load(1, True)])
    assert collect_sorted(warehouse.journal.read(), "feed", "status") == [
        ("players", LOADED)
    ]


def test_retries_produce_the_same_tables_as_a_successful_run(warehouse, deliver):
    schedule = [load(1, False), load(2, True), load(3, False)]
    feed = deliver([("short",)], [("short",)], game("3", "a", "b"))
    run_loads(warehouse, [feed], schedule)
    deliver(game("1", "a", "b") + game("bad", "a", "a"), game("2", "a", "b"))
    assert [r.attempt_number for r in run_loads(warehouse, [feed], schedule)] == [
        1,
        1,
        1,
    ]

    retry_schedule = [Load(load_id, NOON, False) for load_id in (3, 2, 1)]
    records = run_loads(warehouse, [feed], retry_schedule, retry_failed=True)
    assert [(r.attempt_number, r.prepared_rows, r.error_rows) for r in records] == [
        (1, 7, 0),
        (2, 14, 0),
        (2, 14, 7),
    ]
    game_timestamps = set(
        collect_sorted(warehouse.table(feed.prepared), "game_id", "create_timestamp")
    )
    assert game_timestamps == {
        ("2", schedule[1].started_at),
        ("3", schedule[2].started_at),
    }


def test_malformed_lines_are_retained_untruncated_after_staging(warehouse, deliver):
    lines = [("x" * 500,), ("y" * 500,)]
    (record,) = run_loads(
        warehouse, [deliver([*game("1", "a", "b"), *lines])], [load(1, True)]
    )
    assert record.malformed_lines == 2
    assert collect_sorted(warehouse.malformed_lines().read(), "malformed_line") == lines


@pytest.mark.parametrize("loads_per_pass", [2, 3])
def test_staging_retains_every_load_of_a_run(
    warehouse, deliver, players, loads_per_pass
):
    feed = deliver(
        *(game(game_id, "a", "b") + game("bad", "a", "a") for game_id in "123")
    )
    run_loads(
        warehouse,
        [feed, players],
        [load(n, False) for n in (1, 2, 3)],
        True,
        loads_per_pass,
    )
    assert count_rows_by_game_id(warehouse, "stage.game_data") == {
        "1": 7,
        "2": 7,
        "3": 7,
        "bad": 21,
    }
    assert collect_sorted(warehouse.table("stage.player_info"), "load_id") == [
        (1,),
        (2,),
        (3,),
    ]
    staging_table = warehouse.sql_name("stage.game_data")
    assert warehouse.spark.sql(f"SHOW PARTITIONS {staging_table}").count() == 6


def test_snapshot_replacement_is_atomic(spark, warehouse, deliver, monkeypatch):
    feed = deliver(*(game(game_id, "a", "b") for game_id in ("old", "added", "new")))
    run_loads(warehouse, [feed], [load(1, True), load(2, False)])
    observed_counts, original_sql = [], spark.sql

    def run_sql_and_capture_counts(statement, *args, **kwargs):
        result_df = original_sql(statement, *args, **kwargs)
        if statement.startswith("ALTER TABLE"):
            observed_counts.append(count_rows_by_game_id(warehouse, feed.prepared))
        return result_df

    monkeypatch.setattr(spark, "sql", run_sql_and_capture_counts)
    run_loads(warehouse, [feed], [load(3, True)])
    assert observed_counts[-1] == {"new": 7}
    assert all(
        counts["old"] == 7 and "new" not in counts for counts in observed_counts[:-1]
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_journal_matches_definition_after_crash_and_resume(
    request, warehouse, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    original_write_load = Warehouse.write_load

    def write_then_fail(*args):
        original_write_load(*args)
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Warehouse, "write_load", write_then_fail)
        run_schedule(warehouse, data_dir, GameFeed, PlayerFeed)
    reopened = Warehouse.private(warehouse.spark, warehouse.root)
    journal_df = run_schedule(reopened, data_dir, GameFeed, PlayerFeed).journal.read()
    row_counts_df = journal_df.select(
        "load_id", "feed", "status", "prepared_rows", "error_rows"
    )
    assert_matches_sql(row_counts_df, build_definition_sql("load_journal"), data_dir)


class SimulatedFailure(Exception):
    pass


@pytest.mark.parametrize(
    ("owner", "step", "calls"),
    [
        (Warehouse, "stage", 1),
        (Warehouse, "write_load", 3),
        (Warehouse, "write_load", 6),
        (Journal, "add", 3),
    ],
    ids=["staged", "half an append", "snapshot unrecorded", "old snapshot not retired"],
)
def test_crash_at_any_step_causes_no_data_loss_or_duplicates(
    warehouse, deliver, monkeypatch, owner, step, calls
):
    feed = deliver(
        *(game(f"good {n}", "a", "b") + game(f"bad {n}", "a", "a") for n in "1234")
    )
    schedule = [load(1, True), load(2, False), load(3, True), load(4, False)]
    original_step = getattr(owner, step)
    completed_calls = []

    def run_step_then_fail(*args):
        original_step(*args)
        completed_calls.append(step)
        if len(completed_calls) >= calls:
            raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(owner, step, run_step_then_fail)
        run_loads(warehouse, [feed], schedule)
    for _ in range(2):
        reopened = Warehouse.private(warehouse.spark, warehouse.root)
        last_record = run_loads(reopened, [feed], schedule)[-1]
        assert count_rows_by_game_id(reopened, feed.prepared) == {
            "good 3": 7,
            "good 4": 7,
        }
        assert count_rows_by_game_id(reopened, feed.error) == {
            f"bad {n}": 7 for n in "1234"
        }
        assert (
            last_record.entry,
            last_record.prepared_rows,
            last_record.error_rows,
        ) == (3, 14, 28)


def test_uncommitted_attempt_is_never_visible(warehouse, deliver):
    feed = deliver(game("1", "a", "b"), game("2", "a", "b"))
    run_loads(warehouse, [feed], [load(1, True)], retain_staging=True)
    uncommitted_df, _ = feed.route(warehouse.table("stage.game_data"))
    warehouse.write_load(feed.prepared, uncommitted_df, 77)
    reopened = Warehouse.private(warehouse.spark, warehouse.root)
    assert (
        count_rows_by_game_id(reopened, feed.prepared)
        == count_rows_by_game_id(reopened, "stage.game_data")
        == {"1": 7}
    )
    run_loads(warehouse, [feed], [load(2, False)])
    assert count_rows_by_game_id(warehouse, feed.prepared) == {"1": 7, "2": 7}


def test_writer_picks_up_loads_committed_by_previous_writer(warehouse, deliver):
    feed = deliver(game("1", "a", "b"), game("2", "a", "b"))
    run_loads(
        Warehouse.private(warehouse.spark, warehouse.root), [feed], [load(1, True)]
    )
    run_loads(warehouse, [feed], [load(2, False)])
    assert count_rows_by_game_id(warehouse, feed.prepared) == {"1": 7, "2": 7}


def test_files_from_earlier_runs_are_retired_but_not_deleted(
    warehouse, deliver, tmp_path
):
    feed = deliver(game("1", "a", "b") + game("bad", "a", "a"), game("2", "a", "b"))
    run_loads(warehouse, [feed], [load(1, True)], retain_staging=True)
    earlier_files = set(tmp_path.rglob("*"))
    reopened = Warehouse.private(warehouse.spark, warehouse.root)
    run_loads(reopened, [feed], [load(2, True)])
    assert [
        folder.removeprefix(reopened.root) for folder in reopened.retired_folders()
    ] == [
        "/prepared/game_data/version-1/batch=1/attempt=1",
        "/stage/game_data/version-1",
        "/stage/game_data/version-2",
    ]
    reopened.reset()
    assert earlier_files <= set(tmp_path.rglob("*"))


def test_resolving_loser_raises_when_game_has_multiple_opponents(warehouse, deliver):
    feed = deliver(game("1", "a", "b"), game("1", "a", "c", result=""))
    run_loads(warehouse, [feed], [load(1, True), load(2, False)])
    summary_df = warehouse.table("reporting.game_summary")
    assert collect_sorted(summary_df, "winner") == [("a",), ("a",)]
    with pytest.raises(PySparkException, match="game 1 has several opponents"):
        summary_df.collect()


def test_reset_preserves_schemas_and_allows_reload(warehouse, deliver, tmp_path):
    (tmp_path / "page.json").write_text(page(make_player_record("a"), {}))
    feeds = [
        deliver(game("1", "a", "b") + game("2", "a", "a")),
        PlayerFeed(f"{tmp_path}/*.json"),
    ]

    def load_and_count_rows() -> list[tuple]:
        run_loads(warehouse, feeds, [load(1, False)], retain_staging=True)
        return collect_sorted(warehouse.row_counts())

    initial_counts = load_and_count_rows()
    schemas = [warehouse.table(table).schema for table in TABLES]
    assert all(count for _, count in initial_counts)
    warehouse.reset()
    warehouse.reset()
    assert set(collect_sorted(warehouse.row_counts(), "row_count")) == {(0,)}
    assert [warehouse.table(table).schema for table in TABLES] == schemas
    assert load_and_count_rows() == initial_counts


def test_rejects_databases_owned_by_another_warehouse(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="doesn't belong"):
        Warehouse(spark, f"{tmp_path}/elsewhere", warehouse.prefix)


def test_history_merge_is_incremental_and_idempotent(spark, odd_dir, tmp_path):
    schedule = read_schedule(spark, odd_dir)
    archive_path = table_path(odd_dir, "player_pages")
    ContactHistory(spark, str(tmp_path)).merge(archive_path, schedule[:7])
    history = ContactHistory(spark, str(tmp_path))
    history.merge(archive_path, schedule[6:], first_batch=7)
    assert_matches_sql(
        history.versions.read(), build_definition_sql("player_history"), odd_dir
    )


def test_participation_history_processes_only_new_loads(spark, odd_dir, tmp_path):
    schedule = read_schedule(spark, odd_dir)
    archive_paths = [
        table_path(odd_dir, name) for name in ("move_lines", "player_pages")
    ]
    for known_loads in (schedule[:8], schedule, schedule):
        history = ParticipationHistory(spark, str(tmp_path))
        history.update(*archive_paths, known_loads)
    assert_matches_sql(
        history.reports.read(), build_definition_sql("participation_by_load"), odd_dir
    )
    assert not list(tmp_path.glob("*/*/attempt=2"))
