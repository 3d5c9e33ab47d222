"""Tests that streams match their SQL definitions across batch boundaries, restarts and replays."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridfall.definitions import build_definition_sql
from gridfall.operators import stored
from gridfall.operators.stored import BatchTable
from gridfall.plans.reporting import read_profiles
from gridfall.schemas import FEED_SCHEMAS
from gridfall.sources.tables import stream_table, table_path
from gridfall.streaming import ingest, live, reports, tallies
from tests.compare import assert_matches_sql, physical_plan
from tests.feeds import (
    DRAWN,
    NOON,
    SECOND_WINS,
    make_arrow_table,
    changed,
    csv_text,
    game,
    page,
    make_player_record,
    collect_sorted,
    write_feeds,
)

STREAMS = {
    "stream_upsert_players": (ingest.PlayerUpserts, "player_blobs"),
    "stream_game_gate": (reports.GameValidator, "game_moves"),
    "stream_winning_initial_column": (reports.OpeningReport, "game_moves"),
    "stream_single_game_player": (reports.MailingAudience, "game_moves"),
    "stream_nationality_participation": (live.DailyParticipation, "live_moves"),
    "stream_dedup_moves": (live.MoveDeduplication, "live_moves"),
    "stream_game_summary": (live.GameAnnouncements, "live_moves"),
    "stream_bad_move_rate": (live.InvalidMoveRate, "live_moves"),
    "stream_player_sessions": (live.PlayerSessions, "live_moves"),
    "stream_stalled_games": (live.StallAlerts, "live_moves"),
}
STREAMS_WITH_PROFILES = (reports.MailingAudience, live.DailyParticipation)


class IncrementalFeed:
    """A streaming file source that is appended to incrementally, one file per micro-batch."""

    def __init__(self, spark, folder: Path, table: str):
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()
        self.table = table
        self.stream = stream_table(spark, str(folder), table, maxFilesPerTrigger=1)

    def add(self, rows):
        file_index = len(list(self.files.iterdir()))
        file = self.files / f"{file_index}.parquet"
        pq.write_table(
            (
                make_arrow_table(rows, FEED_SCHEMAS[self.table])
                if isinstance(rows, list)
                else rows
            ),
            file,
        )
        os.utime(file, (NOON.timestamp() + file_index,) * 2)
        return self.stream


def delete_last_checkpoint_commits(folder: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the last batch write."""
    for commits_dir in folder.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in commits_dir.iterdir():
            if file.name.lstrip(".").partition(".")[0] == str(last_batch_id):
                file.unlink()


def replay_in_pieces(spark, name: str, data_dir: str, folder: Path) -> None:
    job_class, table = STREAMS[name]
    static_inputs = (
        [read_profiles(spark, data_dir)] if job_class in STREAMS_WITH_PROFILES else []
    )
    rows = pq.read_table(table_path(data_dir, table))
    rows = rows.sort_by("received_at") if table == "live_moves" else rows
    feed = IncrementalFeed(spark, folder, table)
    batch_size = len(rows) // 5 + 1
    for batch_indices in ((0, 1), (2, 3, 4)):
        delete_last_checkpoint_commits(folder / "job")
        for batch_index in batch_indices:
            feed.add(rows.slice(batch_index * batch_size, batch_size))
        job = job_class(spark, *static_inputs, str(folder / "job")).catch_up(
            feed.stream
        )
    if job_class is live.StallAlerts:
        job.end_feed()
    job.catch_up(feed.add([]))
    assert_matches_sql(job.result(), build_definition_sql(name), data_dir)


@pytest.fixture(scope="module")
def replays(request, spark, odd_dir, tmp_path_factory):
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "replays" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                replay_in_pieces,
                spark.newSession(),
                name,
                odd_dir,
                tmp_path_factory.mktemp(name),
            )
            for name in names
        }


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batching_and_crash_recovery(replays, name):
    replays[name].result()


def make_game_message(
    game_id: str, minutes: float, delay: timedelta = timedelta(0)
) -> tuple:
    played_at = NOON + timedelta(minutes=minutes)
    return (int(minutes), game_id, "a", "1", "1", "", played_at, played_at + delay)


def test_each_landing_file_is_a_separate_load(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    split_game = game("split", "a", "b")
    landing_dir.mkdir()
    file_batches = [
        {"a [1].csv": game("1", "a", "b") + split_game[::2], "b.csv": split_game[1::2]},
        {"c.csv": [*game("2", "a", "b"), ("short",)], "d.csv": game("3", "a", "b")},
    ]
    for files in file_batches:
        delete_last_checkpoint_commits(tmp_path / "job")
        for name, rows in files.items():
            (landing_dir / name).write_text(csv_text(rows))
        loader = ingest.MoveFileLoader(spark, f"{tmp_path}/job")
        loader.catch_up(ingest.stream_landing_files(spark, str(landing_dir)))
    assert collect_sorted(loader.result(), "game_id") == [("1",)] * 7 + [("3",)] * 7
    assert collect_sorted(loader.errors.read(), "game_id") == [("split",)] * 7
    ((file, reason),) = collect_sorted(loader.set_aside.read())
    assert file.endswith("/c.csv") and "short" in reason


def test_players_leave_and_rejoin_the_audience(spark, tmp_path_factory, tmp_path):
    data_dir = write_feeds(
        tmp_path_factory.mktemp("feeds"),
        player_blobs=[(page(make_player_record("a")), NOON)],
    )
    job = reports.MailingAudience(spark, read_profiles(spark, data_dir))
    feed = IncrementalFeed(spark, tmp_path, "game_moves")
    batches = [
        game("1", "a", "b"),
        game("2", "a", "c", result=""),
        game("2", "x", "y", "1", ""),
    ]
    audiences = [
        collect_sorted(job.catch_up(feed.add(rows)).result(), "game_id")
        for rows in batches
    ]
    assert audiences == [[("1",)], [], [("1",)]]


def test_stateful_operator_input_has_four_columns(spark, odd_dir):
    changes_df = tallies.compute_game_player_changes(
        stream_table(spark, odd_dir, "game_moves")
    )
    stateful_node = changes_df._jdf.queryExecution().analyzed()
    assert stateful_node.nodeName() == "FlatMapGroupsInPandasWithState"
    assert stateful_node.child().output().size() == 4


def test_stateful_operator_emits_only_winners_who_moved_first(
    spark, tmp_path, monkeypatch
):
    batches = []

    def capture_changes(job, changes_df, batch_id):
        batches.append(collect_sorted(changes_df, "game_id", "player_id", "sign"))

    monkeypatch.setattr(reports.OpeningReport, "absorb", capture_changes)
    opening_move, *later_moves = game("4", "d", "a")
    feed = IncrementalFeed(spark, tmp_path, "game_moves")
    other_games = game("2", "a", "b", SECOND_WINS) + game("3", "c", "a", DRAWN, "draw")
    feed.add(game("1", "a", "b") + other_games + later_moves)
    feed.add([opening_move, *game("1", "x", "y", "1", "")])
    reports.OpeningReport(spark).catch_up(feed.stream)
    assert batches == [[("1", "a", 1)], [("1", "a", -1), ("4", "d", 1)]]


def test_aggregates_nulls_duplicates_and_empty_strings_across_batches(spark, tmp_path):
    job = reports.OpeningReport(spark)
    feed = IncrementalFeed(spark, tmp_path, "game_moves")
    null_column_game = changed(game("11", "a", "b"), 0, grid_column=None)
    null_player_game = changed(game("12", "a", "b"), 1, player_id=None, result=None)
    steps = [
        (game(None, "a", "b"), []),
        (null_column_game + null_player_game + game("", "", "b"), [(None, 1), (1, 2)]),
        (null_column_game + [("", None, None, None, None, NOON)], [(None, 4), (1, 2)]),
        (game("11", "a", "c", result="") + [("12", None, "", "1", "", NOON)], [(1, 1)]),
    ]
    for rows, expected in steps:
        report_df = job.catch_up(feed.add(rows)).result()
        assert (
            collect_sorted(report_df, "initial_column", "initial_column_game_count")
            == expected
        )


def test_duplicate_fan_out_does_not_overflow_int32(spark, tmp_path):
    moves = game("1", "a", "b", "121") * 50_000
    data_dir = write_feeds(
        tmp_path, game_moves=moves, player_blobs=[(page(make_player_record("a")), NOON)]
    )
    report_df = reports.stream_winning_initial_column(spark, data_dir)
    assert collect_sorted(report_df, "initial_column_game_count") == [(50_000**2,)]
    assert collect_sorted(
        reports.stream_single_game_player(spark, data_dir), "player_outcome"
    ) == [("won",)]


def test_late_and_invalid_records_are_quarantined(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "live_moves")
    stream_df = feed.add(
        [
            make_game_message("timely", 0),
            make_game_message("late", 1, timedelta(hours=2)),
        ]
    )
    late_df = live.MoveDeduplication(spark).catch_up(stream_df).untimely()
    assert collect_sorted(late_df, "game_id") == [("late",)]

    stream_df = IncrementalFeed(spark, tmp_path, "player_blobs").add(
        [(page(make_player_record(1), {"id": 2}), NOON)]
    )
    assert collect_sorted(
        ingest.PlayerUpserts(spark).catch_up(stream_df).errors(), "player_id"
    ) == [("2",)]


def test_tick_triggers_alerts_while_feed_is_idle(spark, tmp_path):
    stream_df = IncrementalFeed(spark, tmp_path, "live_moves").add(
        [make_game_message("old", 0), make_game_message("new", 60)]
    )
    job = live.StallAlerts(spark).catch_up(stream_df)
    assert collect_sorted(job.result()) == []
    job.tick(NOON + timedelta(hours=3))
    assert collect_sorted(job.catch_up(stream_df).result()) == [("old", NOON, 1)]


def test_out_of_order_feed_raises(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "live_moves")
    for minutes in (1000, 1001, 0):
        feed.add([make_game_message("1", minutes)])
    with pytest.raises(RuntimeError, match="out of order"):
        live.MoveDeduplication(spark).catch_up(feed.stream)


def test_micro_batch_joins_use_aqe_for_skew_handling(spark, odd_dir, monkeypatch):
    plans = []

    def capture_plan(job, game_players_df, batch_id):
        plans.append(physical_plan(game_players_df.distinct()))

    monkeypatch.setattr(live.DailyParticipation, "absorb", capture_plan)
    live.stream_nationality_participation(spark, odd_dir)
    assert "AdaptiveSparkPlan" in plans[0]


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if STREAMS[name][1] == "live_moves"]
)
def test_events_at_or_before_unix_epoch_are_processed(spark, tmp_path, name):
    timestamps = (
        datetime(1, 1, 2),
        datetime(1969, 7, 20, 20, 17),
        datetime(1970, 1, 1),
    )
    moves = [row for ts in timestamps for row in game(str(ts.year), "a", "b", at=ts)]
    messages = [
        (message_id, *move, move[-1]) for message_id, move in enumerate(moves[:-1])
    ]
    data_dir = write_feeds(
        tmp_path,
        live_moves=messages,
        player_blobs=[(page(make_player_record("a")), NOON)],
    )
    assert assert_matches_sql(
        getattr(live, name)(spark, data_dir), build_definition_sql(name), data_dir
    )


@pytest.mark.parametrize(
    "kind", [reports.OpeningReport, reports.MailingAudience, live.PlayerSessions]
)
def test_reads_per_batch_stay_bounded_as_history_grows(
    spark, odd_dir, tmp_path, monkeypatch, kind
):
    """Use a hot key: player "house" stays active, playing a new opponent every 30 minutes."""
    is_live = kind is live.PlayerSessions
    rows_read = []
    original_read_batches = BatchTable.read_batches
    paths_listed, original_find = [], stored.find

    def find_and_count_paths(*args):
        paths = original_find(*args)
        paths_listed[-1] += len(paths)
        return paths

    def read_and_count_rows(table, batches):
        df = original_read_batches(table, batches)
        rows_read[-1] += df.count()
        return df

    monkeypatch.setattr(BatchTable, "read_batches", read_and_count_rows)
    job = kind(
        spark, *[read_profiles(spark, odd_dir)] * (kind in STREAMS_WITH_PROFILES)
    )
    feed = IncrementalFeed(spark, tmp_path, "live_moves" if is_live else "game_moves")
    monkeypatch.setattr(stored, "find", find_and_count_paths)
    for start in range(0, 20 * 12, 12):
        games = (
            game(f"{n}", "house", f"p{n}", at=NOON + n * live.INACTIVITY_TIMEOUT)
            for n in range(start, start + 12)
        )
        rows_read.append(0)
        paths_listed.append(0)
        job.catch_up(
            feed.add([(0, *r, r[-1]) if is_live else r for rows in games for r in rows])
        )
    assert len(set(rows_read[2:])) == 1, rows_read
    assert max(paths_listed[10:]) <= max(paths_listed[:10]), paths_listed
