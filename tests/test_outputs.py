"""Test data repairs, the campaign export and the CLI. All malformed rows are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from gridfall.cli import main
from gridfall.plans.players import campaign_export, get_current_export_path
from gridfall.plans.repairs import repair_games, repair_players
from gridfall.registry import all_jobs
from tests.feeds import (
    NOON,
    changed,
    csv_text,
    game,
    page,
    make_player_record,
    collect_sorted,
    write_feeds,
)
from tests.test_streams import IncrementalFeed


def test_only_unambiguous_formatting_errors_are_repaired(spark, tmp_path):
    repairable = [("move_number", text) for text in ("+7", " 7", "7.00", "７", "٧")]
    repairable += [("grid_column", '"1"'), ("result", "WIN ")]
    unrepairable = [
        ("move_number", "7th"),
        ("move_number", "7.5"),
        ("grid_column", "５"),
        ("result", "tie"),
    ]
    moves = game("sound", "a", "b") + [
        row
        for field, value in repairable + unrepairable
        for row in changed(game(value, "a", "b"), -1, **{field: value})
    ]
    assert collect_sorted(
        repair_games(spark, write_feeds(tmp_path, game_moves=moves))
    ) == sorted(
        (game_id, player, int(move_number), int(column), result, created_at)
        for _, value in repairable
        for game_id, player, move_number, column, result, created_at in game(
            value, "a", "b"
        )
    )


def test_profile_under_wrong_key_is_repaired_only_if_unambiguous(spark, tmp_path):
    records = [
        make_player_record(1, key="Data"),
        {"id": 2, "user": make_player_record(None, "BR")},
        {**make_player_record(3, key="old"), **make_player_record(3, key="new")},
        {"id": 4, "payload": {"error": "gone"}},
        make_player_record(5),
        ["data"],
    ]
    repaired_df = repair_players(
        spark, write_feeds(tmp_path, player_blobs=[(page(*records), NOON)])
    )
    actual = collect_sorted(
        repaired_df, "player_id", "found_under", "nationality", "details"
    )
    assert [row[:3] for row in actual] == [("1", "Data", "NO"), ("2", "user", "BR")]
    assert json.loads(actual[0][3]) == records[0]["Data"]


@pytest.mark.parametrize(
    "value", ["1e5", "[" * 1100 + "]" * 1100], ids=["exponent", "deep"]
)
def test_value_exceeding_variant_limits_does_not_block_repairs(spark, tmp_path, value):
    profile = f'{{"nat": "FI", "odd": {value}}}'
    same_page_records = [
        make_player_record(1, key="Data"),
        {"id": 2, "user": make_player_record(None, "BR")},
        {**make_player_record(3, key="old"), **make_player_record(3, key="new")},
        make_player_record(4),
        ["data"],
    ]
    pages = [
        (f'{page(*same_page_records)[:-1]}, {{"id": 5, "info": {profile}}}]', NOON),
        (page(make_player_record(6, key="Data")), NOON),
    ]
    repaired_df = repair_players(spark, write_feeds(tmp_path, player_blobs=pages))
    actual = collect_sorted(
        repaired_df, "player_id", "found_under", "nationality", "details"
    )
    expected = [
        ("1", "Data", "NO"),
        ("2", "user", "BR"),
        ("5", "info", "FI"),
        ("6", "Data", "NO"),
    ]
    assert [row[:3] for row in actual] == expected
    assert (
        json.loads(actual[0][3]) == same_page_records[0]["Data"]
        and actual[2][3] == profile
    )


def test_export_contains_recipients_and_replaces_previous_version(spark, tmp_path):
    profiles = [
        (
            page(
                make_player_record("a", None, email=' "A",\n@x.example '),
                make_player_record("b", " NO"),
            ),
            NOON,
        )
    ]
    for result, outcomes in (("draw", ("drew", "drew")), ("win", ("won", "lost"))):
        feeds_dir = write_feeds(
            tmp_path,
            game_moves=game("1", "a", "b", result=result),
            player_blobs=profiles,
        )
        assert campaign_export(spark, feeds_dir, f"{tmp_path}/out").count() == 2
        export_path = get_current_export_path(spark, f"{tmp_path}/out")
        exported_rows = []
        for file in Path(export_path.removeprefix("file:")).glob("*/*.csv"):
            with file.open(newline="") as csv_file:
                outcome = file.parent.name.removeprefix("player_outcome=")
                exported_rows += [
                    (r["email_address"], r["nationality"], outcome)
                    for r in csv.DictReader(csv_file)
                ]
        assert sorted(exported_rows) == [
            ('"a",\n@x.example', "", outcomes[0]),
            ("pb@mail.example", " NO", outcomes[1]),
        ]

    (tmp_path / "out" / "mailing_lists" / "version-3").mkdir()
    assert get_current_export_path(spark, f"{tmp_path}/out") == export_path


def test_cli_commands(spark, tmp_path, capsys):
    (tmp_path / "moves.csv").write_text(csv_text(game("1", "a", "b")))
    (tmp_path / "page.json").write_text(page(make_player_record("a")))
    warehouse_args = [f"{tmp_path}/dw", "--prefix", "cli_"]
    query_args = [
        "sql",
        *warehouse_args,
        "SELECT * FROM cli_reporting.single_game_player",
    ]

    def run_cli(*argv: str, status: int = 0) -> str:
        assert main(argv, spark) == status
        return capsys.readouterr().out

    source_args = [
        "--moves",
        f"{tmp_path}/moves.csv",
        "--players",
        f"{tmp_path}/page.json",
    ]
    assert "games loaded: 7 passed, 0 rejected" in run_cli(
        "load", *warehouse_args, *source_args
    )
    assert "games failed" in run_cli(
        "load", *warehouse_args, "--moves", f"{tmp_path}/absent.csv", status=1
    )
    assert "pa@mail.example" in run_cli(*query_args)
    run_cli("reset", *warehouse_args)
    assert "pa@mail.example" not in run_cli(*query_args)
    assert "/prepared/game_data/" in run_cli("retired", *warehouse_args)

    feeds_dir = write_feeds(tmp_path, game_moves=game("1", "a", "b"))
    run_cli("run", "finished_games", feeds_dir, "--output", f"{tmp_path}/facts")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/facts"), "winner") == [("a",)]
    assert len(run_cli("jobs").splitlines()) == len(all_jobs())


def test_cli_export_manifest_lists_only_latest_export(spark, tmp_path):
    for player in "ab":
        profiles = [(page(make_player_record(player)), NOON)]
        feeds_dir = write_feeds(
            tmp_path, game_moves=game("1", "a", "b"), player_blobs=profiles
        )
        main(
            ["run", "campaign_export", feeds_dir, "--folder", f"{tmp_path}/out"], spark
        )
    manifest = json.loads((tmp_path / "out/mailing_lists/current.json").read_text())
    file_contents = (
        Path(file.removeprefix("file:")).read_text() for file in manifest["files"]
    )
    exported_ids = [
        row["player_id"]
        for text in file_contents
        for row in csv.DictReader(text.splitlines())
    ]
    assert exported_ids == ["b"]
    with pytest.raises(SystemExit):
        main(["run", "campaign_export", feeds_dir], spark)


def test_cli_stream_resumes_from_checkpoint(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "game_moves")
    command = ["run", "stream_game_gate", str(tmp_path), "--folder", f"{tmp_path}/job"]
    for game_ids in ("12", "3"):
        for game_id in game_ids:
            feed.add(game(game_id, "a", "b"))
        main(
            [
                *command,
                "--batch-bytes",
                "1",
                "--output",
                f"{tmp_path}/after-{game_ids}",
            ],
            spark,
        )
    validation_df = spark.read.parquet(f"{tmp_path}/after-3")
    assert collect_sorted(validation_df, "game_id", "row_count") == [
        ("1", 7),
        ("2", 7),
        ("3", 7),
    ]
    assert len(list(tmp_path.glob("job/checkpoints/*/commits/[0-9]"))) == 3
