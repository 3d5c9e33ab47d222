"""Test that warehouse row counts share computation across views and match direct table queries."""

import pytest

from gridfall.definitions import build_definition_sql
from gridfall.operators.lineage import save_table
from gridfall.warehouse import catalog
from gridfall.warehouse.catalog import RELATIONS, TABLES, Warehouse
from gridfall.warehouse.jobs import create_warehouse
from gridfall.warehouse.journal import Load
from gridfall.warehouse.loads import GameFeed, run_loads
from tests.compare import assert_matches_sql, get_plan_scans
from tests.feeds import (
    NOON,
    changed,
    game,
    page,
    make_player_record,
    collect_sorted,
    staged,
    write_feeds,
)


def append(warehouse: Warehouse, load_id: int, moves: list[tuple]) -> None:
    run_loads(
        warehouse,
        [GameFeed(staged(warehouse.spark, moves))],
        [Load(load_id, NOON, False)],
    )


@pytest.fixture(scope="module")
def warehouse(spark) -> Warehouse:
    warehouse = Warehouse.private(spark)
    append(warehouse, 1, game("1", "a", "b"))
    return warehouse


def test_view_counts_reuse_player_game_rows(warehouse, monkeypatch):
    scans = []

    def record_scans_and_save(df, name):
        scans.extend(get_plan_scans(df))
        return save_table(df, name)

    monkeypatch.setattr(catalog, "save_table", record_scans_and_save, raising=False)
    scans += get_plan_scans(
        warehouse.row_counts([name for name in RELATIONS if name not in TABLES])
    )
    # Apart from the shared player-game rows, only the summary's final moves need a table scan.
    assert sum("prepared.game_data" in scan for scan in scans) == 1


def test_counts_reflect_new_loads_and_leave_nothing_cached(spark, warehouse):
    counts_before = collect_sorted(warehouse.row_counts())
    append(warehouse, 2, game("1", "a", "c", result="") + game("2", "a", "b"))
    counts_after = collect_sorted(warehouse.row_counts())
    (scan,) = get_plan_scans(warehouse.table("reporting.player_game"))
    assert "prepared.game_data" in scan
    expected_counts = [
        (name, spark.table(warehouse.sql_name(name)).count()) for name in RELATIONS
    ]
    assert counts_before != counts_after == sorted(expected_counts)


def test_counts_handle_nulls_duplicates_and_empty_strings(spark, tmp_path):
    moves = [
        *game("twice", "a", "b") * 2,
        *game(None, "a", "b"),
        *game("", "", "c"),
        *changed(game("nameless opening", "a", "d"), 0, player_id=None),
        *changed(game("unknown column", "e", "a"), 0, grid_column=None),
    ]
    profiles = page(
        make_player_record("a"),
        make_player_record("d", None),
        make_player_record("e"),
        make_player_record(None),
    )
    pages = [(body, NOON) for body in (profiles, profiles, "[]", "")]
    feeds_dir = write_feeds(tmp_path, game_moves=moves, player_blobs=pages)
    assert assert_matches_sql(
        create_warehouse(spark, feeds_dir),
        build_definition_sql("create_warehouse"),
        feeds_dir,
    )
