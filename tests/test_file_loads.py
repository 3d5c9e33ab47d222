"""Test file readers and loaders against the SQL definitions using full tables exported to files."""

from pathlib import Path

import pytest

from gridfall.definitions import build_standalone_query
from gridfall.operators.records import (
    details_as_json,
    flag_record_validity,
    explode_pages,
)
from gridfall.schemas import MOVE_FIELDS, QUALITY_FLAG_COLUMN
from gridfall.sources.move_files import file_id_columns, read_move_files
from gridfall.sources.pages import read_page_files
from gridfall.sources.tables import table_path
from gridfall.streaming.ingest import MoveFileLoader, stream_landing_files
from gridfall.warehouse.catalog import Warehouse
from gridfall.warehouse.journal import read_schedule
from gridfall.warehouse.loads import GameFeed, refresh, run_loads
from tests.compare import assert_matches_sql, query

LINES_PER_PART = 80


@pytest.fixture(scope="module")
def move_files(odd_dir, tmp_path_factory) -> Path:
    """Split each archived move file into part files, repeating the header in each."""
    output_dir = tmp_path_factory.mktemp("moves")
    files_sql = "SELECT load_id, file_id, list(line ORDER BY line_number) FROM move_lines GROUP BY ALL"
    for load_id, file_id, (header, *lines) in query(odd_dir, files_sql):
        for part, start in enumerate(range(0, len(lines) + 1, LINES_PER_PART)):
            path = (
                output_dir
                / f"load_id={load_id}/file_id={file_id}/part={part}/moves.csv"
            )
            path.parent.mkdir(parents=True)
            path.write_bytes(
                "\n".join([header, *lines[start : start + LINES_PER_PART]]).encode()
            )
    return output_dir


def test_read_move_files_matches_sql(spark, odd_dir, move_files):
    moves_df = read_move_files(spark, str(move_files)).select(
        *file_id_columns(), *MOVE_FIELDS, "malformed_line"
    )
    assert assert_matches_sql(
        moves_df, build_standalone_query("SELECT * FROM parsed_lines"), odd_dir
    )


def test_read_page_files_matches_sql(spark, odd_dir, tmp_path):
    for i, (body,) in enumerate(query(odd_dir, "SELECT player_blob FROM player_blobs")):
        (tmp_path / f"{i}.json").write_bytes(body.encode())
    records_df = flag_record_validity(
        explode_pages(read_page_files(spark, str(tmp_path)), "body")
    )
    expected_sql = build_standalone_query(
        "SELECT * EXCLUDE (create_timestamp) FROM debatch_players"
    )
    assert assert_matches_sql(
        records_df.select("player_id", details_as_json(), QUALITY_FLAG_COLUMN),
        expected_sql,
        odd_dir,
    )


def test_game_load_matches_sql(spark, odd_dir, move_files):
    warehouse = Warehouse.private(spark)
    feed = GameFeed(f"{move_files}/load_id={{load_id}}")
    run_loads(warehouse, [feed], read_schedule(spark, odd_dir))
    expected_sql = build_standalone_query(
        "SELECT * EXCLUDE (load_id) FROM published_moves"
    )
    assert assert_matches_sql(
        warehouse.table(feed.prepared).drop("load_id"), expected_sql, odd_dir
    )


def test_refresh_row_counts_match_sql(spark, odd_dir, move_files, tmp_path):
    sources = f"{move_files}/load_id={{load_id}}", table_path(odd_dir, "player_pages")
    warehouse = refresh(
        spark, str(tmp_path), *sources, read_schedule(spark, odd_dir), "refreshed_"
    )
    expected_sql = build_standalone_query("SELECT * FROM refreshed_row_counts")
    assert assert_matches_sql(warehouse.row_counts(), expected_sql, odd_dir)


def test_streaming_ingest_matches_sql(spark, odd_dir, move_files):
    loader = MoveFileLoader(spark).catch_up(
        stream_landing_files(spark, str(move_files), 25)
    )
    assert assert_matches_sql(
        loader.result(), build_standalone_query("SELECT * FROM moves_by_file"), odd_dir
    )
