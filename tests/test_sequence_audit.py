"""Test that the sequence audit validates games once and shuffles only moves from flagged games."""

import pytest

from gridfall.definitions import build_definition_sql
from gridfall.operators.joins import HOT_KEY_ROWS
from gridfall.operators.lineage import save_table
from gridfall.plans import quality
from tests.compare import assert_matches_sql, physical_plan, get_plan_scans
from tests.feeds import NOON, changed, game, collect_sorted, write_feeds


@pytest.fixture(scope="module")
def examination(spark, odd_dir) -> tuple[list[str], list[str]]:
    """Return the scans and physical plan lines of the query that computes the audit results."""
    recorded_plans = []

    def record_plan_and_save(df, name):
        recorded_plans.append((get_plan_scans(df), physical_plan(df).splitlines()))
        return save_table(df, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "save_table", record_plan_and_save)
        record_plan_and_save(quality.move_sequence_audit(spark, odd_dir), "result")
    return recorded_plans[0]


def test_audit_does_not_recompute_validation(examination):
    scans, _ = examination
    assert sum("grid_column" in scan for scan in scans) == 1


def test_bloom_filter_is_applied_to_moves_before_first_shuffle(examination):
    _, plan_lines = examination
    (node,) = (
        line for line in plan_lines if "FileScan" in line and "grid_column" in line
    )
    while "might_contain" not in node:
        preceding_lines = reversed(plan_lines[: plan_lines.index(node)])
        node = next(
            line for line in preceding_lines if line.index("- ") < node.index("- ")
        )
        assert "Exchange" not in node


def test_plan_broadcasts_only_top_hot_keys(examination):
    _, plan_lines = examination
    (broadcast_child,) = (
        next_line
        for line, next_line in zip(plan_lines, plan_lines[1:])
        if "BroadcastExchange" in line
    )
    assert "TakeOrderedAndProject" in broadcast_child


def test_audit_of_clean_games_is_empty_and_preserves_session_conf(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path, game_moves=game("1", "a", "b") + game("2", "b", "c")
    )
    original_conf = spark.conf.getAll
    assert collect_sorted(quality.move_sequence_audit(spark, feeds_dir)) == []
    assert spark.conf.getAll == original_conf


def test_audit_handles_nulls_duplicates_empty_strings_and_hot_key(spark, tmp_path):
    moves = [
        *game(None, "a", "b") * 2,
        *game("", "", "b") * 2,
        *game("spotless", "a", "b"),
        *changed(game("rejected", "a", "b") * 2, 0, grid_column="5"),
        *changed(game("null result", "a", "b") * 2, 0, result=None),
        *changed(game("padded number", "a", "b") * 2, 0, move_number="01"),
        *changed(game("no number", "a", "b"), 2, move_number=None),
        *changed(game("moves again", "a", "b"), 1, player_id="a", result="draw"),
        *game("blank row", "a", "b"),
        ("blank row", None, None, None, None, NOON),
        *game("hot", "a", "b"),
        *game("hot", "a", "b")[:1] * HOT_KEY_ROWS,
    ]
    feeds_dir = write_feeds(tmp_path, game_moves=moves)
    audit_df = quality.move_sequence_audit(spark, feeds_dir)
    assert collect_sorted(audit_df) == [
        ("", 7, 0, 0, 0, 0),
        ("hot", HOT_KEY_ROWS, 0, 0, 0, 0),
        ("moves again", 0, 0, 0, 2, 1),
        ("no number", 0, 0, 1, 0, 0),
        ("null result", 6, 1, 0, 0, 0),
        ("padded number", 7, 0, 0, 0, 0),
    ]
    assert_matches_sql(audit_df, build_definition_sql("move_sequence_audit"), feeds_dir)
