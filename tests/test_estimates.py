"""Test that approximate and iterative results are within their error bounds of the exact values."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from gridfall.operators.communities import find_communities
from gridfall.operators.lineage import save_table
from gridfall.plans import estimates, networks, quality, ratings
from tests.compare import physical_plan, query
from tests.feeds import make_df, collect_sorted


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_participation_is_within_tolerance(spark, data_dir):
    exact = query(
        data_dir,
        "SELECT nationality, count(DISTINCT game_id), count(DISTINCT player_id)"
        " FROM route_games JOIN player_details USING (player_id) GROUP BY 1 ORDER BY 1 NULLS FIRST",
    )
    actual = collect_sorted(estimates.approx_nationality_participation(spark, data_dir))
    assert actual == [
        (nationality, close_to(games), close_to(players))
        for nationality, games, players in exact
    ]


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    appearances_df = spark.range(300_000).selectExpr(
        "string(id) AS game_id", "string(id % 90000) AS player_id"
    )
    profiles_df = spark.range(90_000).selectExpr(
        "string(id) AS player_id", "'NO' AS nationality"
    )
    baseline = collect_sorted(
        estimates.estimate_participation(appearances_df.coalesce(1), profiles_df)
    )
    assert baseline == [("NO", close_to(300_000), close_to(90_000))]
    assert baseline == collect_sorted(
        estimates.estimate_participation(
            appearances_df.union(appearances_df), profiles_df
        )
    )


def test_approx_active_players_is_within_tolerance(spark, data_dir):
    exact = query(
        data_dir,
        """
        SELECT grain, min(date_trunc(if(grain = 'all', 'day', grain), create_timestamp))::DATE,
            count(*), count(DISTINCT player_id)
        FROM route_games, unnest(['day', 'week', 'month', 'all']) AS grains(grain)
        WHERE player_id IS NOT NULL
        GROUP BY grain, date_trunc(if(grain = 'all', 'century', grain), create_timestamp)
        ORDER BY 1, 2
        """,
    )
    actual = collect_sorted(estimates.approx_active_players(spark, data_dir))
    assert actual == [(*period, close_to(players)) for *period, players in exact]


def test_think_time_quantiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT move_number, list(micros ORDER BY micros) FROM think_times GROUP BY 1"
    exact = dict(query(data_dir, sql))
    actual = collect_sorted(estimates.approx_think_time(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (n, len(times)) for n, times in exact.items()
    )
    for move_number, count, *values in actual:
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            ranks = [
                rank for rank, time in enumerate(exact[move_number], 1) if time == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_approx_frequent_games_finds_heavy_hitters(spark, data_dir):
    sql = "SELECT moves, count(*) FROM replay_boards WHERE verdict = 'legal' GROUP BY 1"
    exact = dict(query(data_dir, sql))
    actual = dict(collect_sorted(estimates.approx_frequent_games(spark, data_dir)))
    total = sum(exact.values())
    assert {moves for moves, count in exact.items() if count >= 0.002 * total} <= set(
        actual
    )
    for moves, estimate in actual.items():
        assert abs(estimate - exact[moves]) <= 0.001 * total <= exact[moves]


def test_samples_ten_percent_of_games_with_all_their_moves(spark, data_dir):
    rows = query(data_dir, "SELECT * FROM game_moves WHERE game_id IS NOT NULL")
    sample = collect_sorted(quality.sample_games(spark, data_dir))
    sampled_ids = {row[0] for row in sample}
    total_games = len({row[0] for row in rows})
    assert Counter(sample) == Counter(row for row in rows if row[0] in sampled_ids)
    assert abs(len(sampled_ids) - total_games / 10) <= 1 + 1.5 * math.sqrt(total_games)


def test_victory_rank_matches_exact_pagerank(spark, data_dir):
    players = [
        p for (p,) in query(data_dir, "SELECT DISTINCT player_id FROM appearances")
    ]
    player_index = {player: i for i, player in enumerate(players)}
    adjacency = np.zeros((len(players), len(players)))
    wins = query(
        data_dir, "SELECT winner, loser FROM finished_games WHERE result = 'win'"
    )
    for winner, loser in wins:
        adjacency[player_index[winner], player_index[loser]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(players)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(players), 0.15 / len(players)))
    actual = dict(collect_sorted(ratings.victory_rank(spark, data_dir)))
    assert actual == pytest.approx(dict(zip(players, exact)), rel=0.01)


def modularity(edges: list[tuple], communities: dict) -> float:
    volumes = Counter(communities[node] for edge in edges for node in edge)
    internal_edges = sum(communities[a] == communities[b] for a, b in edges)
    return internal_edges / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def test_detects_communities_in_sample_data(spark, sample_dir):
    edges = query(
        sample_dir,
        "SELECT min(player_id), max(player_id) FROM player_game GROUP BY game_id",
    )
    actual = collect_sorted(networks.player_communities(spark, sample_dir))
    assert [player for player, *_ in actual] == sorted(
        {player for edge in edges for player in edge}
    )
    assert modularity(edges, {player: label for player, label, _ in actual}) > 0.38
    members = defaultdict(list)
    for player, *community in actual:
        members[tuple(community)].append(player)
    assert all(
        community == (min(players), len(players))
        for community, players in members.items()
    )


def test_detects_planted_communities_regardless_of_partitioning(spark):
    rng = Random(3)
    pairs = combinations(range(400), 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.16 if a % 4 == b % 4 else 0.025)
    ]
    edges += [(1000, 1001)]
    assert modularity(edges, {node: node % 4 for node in range(1002)}) > 0.4
    edges_df = make_df(
        spark, [(*edge, 1) for edge in edges], "source int, target int, weight bigint"
    )
    communities = dict(collect_sorted(find_communities(edges_df)))
    assert modularity(edges, communities) > 0.3
    assert {
        node for node, label in communities.items() if label == communities[1000]
    } == {1000, 1001}
    assert communities == dict(
        collect_sorted(find_communities(edges_df.repartition(5)))
    )


def test_detects_two_communities_in_dense_graph(spark):
    num_nodes = 3000
    is_internal_edge = "pmod(hash(id, 3), 100) < 86"
    pairs_df = spark.range(1_000_000).selectExpr(
        f"pmod(hash(id, 1), {num_nodes}) AS source",
        f"pmod(hash(id, 2), {num_nodes // 2}) * 2 + pmod(hash(id, if({is_internal_edge}, 1, 4)), 2) AS target",
    )
    edges_df = pairs_df.where("source != target")
    communities = dict(
        collect_sorted(find_communities(edges_df.selectExpr("*", "1L AS weight")))
    )
    assert (
        modularity(list(zip(*edges_df.toArrow().to_pydict().values())), communities)
        > 0.4
    )


def test_community_detection_does_not_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan_and_save(df, *args):
        df.collect()
        plans.append(physical_plan(df))
        return save_table(df, *args)

    monkeypatch.setattr(
        "gridfall.operators.communities.save_table", capture_plan_and_save
    )
    triangles = [
        (*pair, 1)
        for nodes in ((0, 1, 2), (3, 4, 5))
        for pair in combinations(nodes, 2)
    ]
    result_df = find_communities(
        make_df(spark, triangles, "source int, target int, weight bigint")
    )
    labels = [label for _, label in collect_sorted(result_df)]
    assert labels == [labels[0]] * 3 + [labels[3]] * 3 and labels[0] != labels[3]
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
    assert result_df.sparkSession is spark
