"""Test shared operators with lowered thresholds so small inputs exercise large-scale code paths."""

from datetime import timedelta
from functools import partial
from itertools import groupby
from random import Random
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridfall.definitions import build_definition_sql
from gridfall.operators.facts import build_game_facts
from gridfall.operators.gate import flag_game_validity
from gridfall.operators.graph import (
    symmetrize_edges,
    connected_components,
    label_components,
)
from gridfall.operators.joins import lookup_join
from gridfall.operators.links import cached_links
from gridfall.operators.ranking import with_distributed_row_number
from gridfall.operators.repeat import repeat_rows
from gridfall.operators.replay import replay_games
from gridfall.operators.stored import BatchTable, UpsertTable
from gridfall.plans.activity import daily_activity, participation_cube
from gridfall.plans.players import compute_win_streaks
from gridfall.plans.ratings import player_strength
from gridfall.schemas import QUALITY_FLAG_COLUMN
from gridfall.session import run_concurrently, session_settings
from gridfall.storage import WorkFolder, discarding_work, find
from tests.compare import assert_matches_sql, physical_plan
from tests.feeds import DRAWN, NOON, make_df, game, collect_sorted, staged, write_feeds

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "23",
}


@pytest.fixture
def skewed_moves(spark):
    """Return 60,000 moves, a third of them in one game and 1% with an out-of-range grid column."""
    return spark.range(60_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 'hot', string(id DIV 12)) AS game_id",
        "string(id % 2) AS player_id",
        "string(id) AS move_number",
        "if(id % 100 = 1, '9', '1') AS grid_column",
        "'' AS result",
    )


def test_validation_distributes_hot_key_across_partitions(
    spark, skewed_moves, monkeypatch
):
    monkeypatch.setattr("gridfall.operators.joins.HOT_KEY_ROWS", 1000)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        flagged_df = flag_game_validity(skewed_moves)
        partition_counts_df = flagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if(QUALITY_FLAG_COLUMN)
        )
        _, row_counts, valid_counts = zip(*partition_counts_df.collect())
    assert max(row_counts) < 10_000
    assert (sum(row_counts), sum(valid_counts)) == (60_000, 40_000 - 400 * 8)
    assert "ReusedExchange" in physical_plan(partition_counts_df)


def test_validation_distributes_null_game_ids_across_partitions(
    spark, skewed_moves, monkeypatch
):
    monkeypatch.setattr("gridfall.operators.joins.HOT_KEY_ROWS", 1000)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        flagged_df = flag_game_validity(skewed_moves.replace("hot", None))
        partition_counts_df = flagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if(QUALITY_FLAG_COLUMN)
        )
        _, row_counts, valid_counts = zip(*partition_counts_df.collect())
    assert max(row_counts) < 10_000
    assert (sum(row_counts), sum(valid_counts)) == (60_000, 40_000 - 400 * 8)


def test_cached_links_preserves_session_aqe_setting(spark):
    edges_df = symmetrize_edges(
        spark.range(9).selectExpr("id AS source", "id + 1 AS target")
    )
    with cached_links(edges_df) as links:
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert "Adaptive" not in physical_plan(links.nodes())


def test_batch_table_is_listed_once_for_sequential_batches(
    spark, tmp_path, monkeypatch
):
    listed_patterns = []
    monkeypatch.setattr(
        "gridfall.operators.stored.find",
        lambda *args: listed_patterns.append(args[2]) or find(*args),
    )
    table, other_writer = (
        BatchTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    for batch_id in range(4):
        assert (
            collect_sorted(table.read_latest(before=batch_id))
            == [(batch_id - 1,)][:batch_id]
        )
        (other_writer if batch_id == 2 else table).write(
            batch_id, spark.range(batch_id, batch_id + 1)
        )
    assert sum(pattern.startswith("batch=*") for pattern in listed_patterns) == 1


def test_validation_is_correct_when_hot_keys_exceed_broadcast_limit(
    skewed_moves, monkeypatch
):
    monkeypatch.setattr("gridfall.operators.joins.MAX_HOT_KEYS", 100)
    monkeypatch.setattr("gridfall.operators.joins.HOT_KEY_ROWS", 1)
    assert (
        flag_game_validity(skewed_moves).where(QUALITY_FLAG_COLUMN).count()
        == 40_000 - 400 * 8
    )


def test_lookup_join_with_aggregate_allows_aqe_skew_join(spark, skewed_moves):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    joined_df = lookup_join(
        skewed_moves, skewed_moves.groupBy("game_id").count(), ["game_id"]
    )
    with session_settings(spark, MANY_PARTITIONS_CONF | skew_join_conf):
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("count"), F.max("move_number")
        )
        assert (
            max(row_count for _, row_count, _ in partition_stats_df.collect()) < 10_000
        )
    assert "skew=true" in physical_plan(partition_stats_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(500).selectExpr("id % 2 AS side", "id")
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_rows = collect_sorted(
            with_distributed_row_number(df, "side", [F.desc("id")], "place"),
            "id",
            "place",
        )
    assert numbered_rows == [(n, 250 - n // 2) for n in range(500)]


def test_win_streaks_continue_across_partitions(spark):
    rng = Random(1)
    wins = [rng.random() < 0.8 or 100 < n < 190 or n > 350 for n in range(400)]
    moves = [
        row
        for n, won in enumerate(wins)
        for row in game(
            f"{n:03}",
            "house",
            f"p{n % 7}",
            "121" if won else "12",
            at=NOON + timedelta(n // 3),
        )
    ]
    streaks = [
        list(streak) for won, streak in groupby(range(400), wins.__getitem__) if won
    ]
    longest_streak = max(streaks, key=len)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        house_row = collect_sorted(
            compute_win_streaks(build_game_facts(staged(spark, moves)))
        )[0]
    assert house_row == (
        "house",
        len(longest_streak),
        f"{longest_streak[0]:03}",
        len(streaks[-1]),
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = make_df(
        spark, [("none", 0), ("one", 1), ("many", 95)], "name string, copies bigint"
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        copies = collect_sorted(
            repeat_rows(counts_df, "name", 10).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert [row[:2] for row in copies] == [
        *(("many", n) for n in range(95)),
        ("one", 0),
    ]
    assert len({partition_id for *_, partition_id in copies}) > 5


def test_replay_returns_expected_verdicts_and_boards(spark):
    oversized_sequence = "1234" * 2100
    cases = {
        ("1212121", "win"): ("legal", "xo..xo..xo..x..."),
        ("12233434144", "win"): ("legal", "xoooxxxo..xo...x"),
        (DRAWN, "draw"): ("legal", "xoxoxoxooxoxoxox"),
        ("12", ""): ("unfinished", "xo.............."),
        ("121", "win"): ("wrong_result", "xo..x..........."),
        ("12121212", "win"): ("illegal", None),
        ("11111", ""): ("illegal", None),
        (oversized_sequence, "draw"): ("illegal", None),
    }
    moves = [
        row for n, case in enumerate(cases) for row in game(str(n), "a", "b", *case) * 2
    ]
    actual = collect_sorted(
        replay_games(staged(spark, moves)), "moves", "verdict", "board"
    )
    assert actual == sorted(
        (columns, *outcome) for (columns, _), outcome in cases.items()
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = [
        *((n, n + 1) for n in range(299)),
        *((n, 600) for n in range(400, 600)),
        (701, 700),
    ]
    components_df = label_components(
        connected_components(make_df(spark, edges, "source int, target int"))
    )
    expected_components = (range(300), range(400, 601), range(700, 702))
    assert collect_sorted(components_df) == [
        (node, nodes[0], len(nodes)) for nodes in expected_components for node in nodes
    ]


@pytest.fixture
def tiny_shards(monkeypatch):
    monkeypatch.setattr("gridfall.operators.links.MIN_LINKS_PER_TASK", 1)


def test_player_strength_matches_sql_with_sharded_hub(spark, tiny_shards, tmp_path):
    pairs = [("house" if n % 3 else f"p{n % 7}", f"p{7 + n % 40}") for n in range(120)]
    moves = [
        row
        for n, pair in enumerate(pairs)
        for row in game(str(n), *pair, "121"[: 2 + n % 2])
    ]
    feeds_dir = write_feeds(tmp_path, game_moves=moves)
    assert_matches_sql(
        player_strength(spark, feeds_dir),
        build_definition_sql("player_strength"),
        feeds_dir,
    )


def test_sharded_hub_sends_and_receives_each_message_once(spark, tiny_shards):
    edges_df = symmetrize_edges(
        make_df(
            spark,
            [(100, n, 1) for n in range(40)],
            "source int, target int, weight int",
        )
    )
    with cached_links(edges_df) as links:
        messages_df = links.send(links.nodes().withColumn("value", F.col("node")))
        assert (
            messages_df.where("source = 100").select("source_shard").distinct().count()
            > 1
        )
        products_df = messages_df.withColumn(
            "product", links.own("value") * F.col("value") * F.col("weight")
        )
        totals_by_node = dict(
            collect_sorted(products_df.groupBy("node").sum("product"))
        )
    assert totals_by_node == {
        100: 100 * sum(range(40)),
        **{n: 100 * n for n in range(40)},
    }


def test_upsert_table_matches_reference_dict_across_compactions(spark, tmp_path):
    rng = Random(2)
    schema = "key string, value int"
    expected = {}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    keys = [None, *"abcd"]
    for batch_id in range(6):
        upserted_keys, deleted_key = rng.sample(keys, 2), rng.choice(keys)
        expected.pop(deleted_key, None)
        expected |= dict.fromkeys(upserted_keys, batch_id)
        upserts_df = make_df(
            spark, [(key, batch_id) for key in upserted_keys] * 2, schema
        )
        for _ in range(2):
            table.merge(
                batch_id, upserts_df, make_df(spark, [(deleted_key,)], "key string")
            )
        assert sorted(collect_sorted(table.read()), key=str) == sorted(
            [*expected.items()] * 2, key=str
        )


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "batch=1" / "attempt=1" / "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == collect_sorted(table.read_latest()) == [(0,)]
    table.write(1, spark.range(5, 6))
    assert collect_sorted(table.read()) == [(0,), (5,)]


def test_work_folders_use_checkpoint_dir_and_are_cleaned_up(spark):
    with discarding_work():
        path = WorkFolder(spark, "test").path
        spark.range(1).write.parquet(path)
        assert find(spark, path, "*")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir) and not find(spark, path, "*")


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        WorkFolder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_concurrent_actions_have_isolated_local_properties(spark):
    context, barrier = spark.sparkContext, Barrier(3)

    def set_and_get_property(name: str) -> str:
        context.setLocalProperty("action", name)
        barrier.wait(timeout=30)
        return context.getLocalProperty("action")

    assert run_concurrently(
        partial(set_and_get_property, name) for name in "abc"
    ) == list("abc")


def test_participation_cube_plan_has_no_expand_node(spark, odd_dir):
    assert "Expand" not in physical_plan(participation_cube(spark, odd_dir))


def test_daily_activity_does_not_rescan_game_moves(spark, odd_dir):
    assert not [
        file
        for file in daily_activity(spark, odd_dir).inputFiles()
        if "game_moves" in file
    ]
