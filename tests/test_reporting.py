"""Test the three reports end to end from CSV and JSON inputs small enough to verify by hand."""

import json
from decimal import Decimal

import pytest

from gridfall.plans import reporting
from gridfall.warehouse.loads import refresh
from tests.compare import physical_plan
from tests.feeds import (
    SECOND_WINS,
    changed,
    csv_text,
    game,
    make_player_record,
    collect_sorted,
    write_feeds,
)

NATIONALITIES = {
    11: "PT",
    12: "SE",
    13: "FI",
    14: "JP",
    15: "JP",
    16: "KE",
    17: "AR",
    18: "IS",
}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    repeat_player_games = [
        game(str(20 + n), "11", "12", f"{column}21")
        for n, column in enumerate("4333221")
    ]
    games = [
        changed(game("1", "11", "12"), 2, move_number="third"),
        changed(game("2", "11", "12"), 2, grid_column="b#"),
        changed(game("3", "11", "12"), 2, grid_column="55"),
        game("4", "11", "12", result="resigned"),
        game("10", "99", "99", result=""),
        *repeat_player_games,
        game("30", "13", "14", "421"),
        game("31", "14", "15", "421"),
        game("32", "16", "17", "421"),
        game("33", "11", "12", SECOND_WINS),
        game("34", "11", "12", SECOND_WINS),
        game("35", "11", "12", result="draw"),
        game("36", "18", "14", result="draw"),
    ]
    records = [
        make_player_record(10, key="profile"),
        *(make_player_record(*player) for player in NATIONALITIES.items()),
    ]
    data_dir = tmp_path_factory.mktemp("season")
    (data_dir / "moves.csv").write_text(csv_text(row for rows in games for row in rows))
    (data_dir / "players.json").write_text(json.dumps(records, indent=2))
    refresh(
        spark, f"{data_dir}/dw", f"{data_dir}/moves.csv", f"{data_dir}/players.json"
    )
    return lambda statement: [tuple(row) for row in spark.sql(statement).collect()]


def test_all_rows_of_invalid_games_are_rejected(ask):
    game_ids_sql = "SELECT DISTINCT game_id::int AS id FROM {}.game_data ORDER BY id"
    assert [game_id for (game_id,) in ask(game_ids_sql.format("error"))] == [
        1,
        2,
        3,
        4,
        10,
    ]
    assert [n for (n,) in ask(game_ids_sql.format("prepared"))] == [
        *range(20, 27),
        *range(30, 37),
    ]
    assert ask("SELECT count(*) FROM error.game_data") == [(35,)]


def test_records_without_a_profile_are_stored_intact_in_error_table(ask):
    rejected_rows = ask(
        "SELECT player_id, details:profile.nat::string FROM error.player_info"
    )
    assert rejected_rows == [("10", "NO")]
    profiles = ask(
        "SELECT player_id::int, details:nat::string FROM prepared.player_info"
    )
    assert dict(profiles) == NATIONALITIES


def test_winning_initial_column(ask):
    assert ask("SELECT * FROM reporting.winning_initial_column") == [
        (4, 4, 10, Decimal("40.00"), 1),
        (3, 3, 10, Decimal("30.00"), 2),
        (2, 2, 10, Decimal("20.00"), 3),
        (1, 1, 10, Decimal("10.00"), 4),
    ]


def test_game_between_same_nationality_players_counts_once(ask):
    expected_counts = {"AR": 1, "FI": 1, "IS": 1, "JP": 3, "KE": 1, "PT": 10, "SE": 10}
    actual = ask(
        "SELECT nationality, game_count FROM reporting.nationality_participation"
    )
    assert actual == list(expected_counts.items())


def test_single_game_player(ask):
    assert ask("SELECT * FROM reporting.single_game_player ORDER BY player_id") == [
        ("13", "30", "p13@mail.example", "FI", "won"),
        ("15", "31", "p15@mail.example", "JP", "lost"),
        ("16", "32", "p16@mail.example", "KE", "won"),
        ("17", "32", "p17@mail.example", "AR", "lost"),
        ("18", "36", "p18@mail.example", "IS", "drew"),
    ]


def test_percentages_are_rounded_half_up(spark, tmp_path):
    moves = [
        row for n in range(32) for row in game(str(n), "a", "b", "111" if n else "211")
    ]
    report_df = reporting.winning_initial_column(
        spark, write_feeds(tmp_path, game_moves=moves)
    )
    assert collect_sorted(report_df, "percent_of_total") == [
        (Decimal("3.13"),),
        (Decimal("96.88"),),
    ]


@pytest.mark.parametrize(
    "analysis",
    [
        reporting.winning_initial_column,
        reporting.nationality_participation,
        reporting.single_game_player,
    ],
)
def test_reports_scan_moves_once_and_prune_timestamp_column(spark, odd_dir, analysis):
    plan_lines = physical_plan(analysis(spark, odd_dir)).splitlines()
    (scan,) = (line for line in plan_lines if "FileScan parquet [game_id" in line)
    assert "create_timestamp" not in scan
