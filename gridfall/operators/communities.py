"""Community detection on a weighted graph by parallel modularity optimization."""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.functions.values import sums
from gridfall.operators.graph import symmetrize_edges
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.session import bind_to_session, create_no_broadcast_session
from gridfall.storage import WorkFolder


@dataclass(frozen=True)
class _Clustering:
    """A saved assignment of nodes to groups, with the statistics needed for the next iteration."""

    # Total edge `weight` from each `node` of a `group` to each `other` group, including its own.
    ties: DataFrame
    # Sum of member degrees per `group`.
    volumes: DataFrame
    total_volume: float
    modularity: float
    folder: WorkFolder

    def members(self) -> DataFrame:
        return self.ties.where(F.col("group") == F.col("other")).select(
            "node", "group", "degree"
        )

    def with_volume(self, df: DataFrame, group_col: str) -> DataFrame:
        return lookup_join(
            df, self.volumes.toDF(group_col, f"{group_col}_volume"), [group_col]
        )


def find_communities(edges: DataFrame, min_relative_gain: float = 0.02) -> DataFrame:
    """Assign a `group` to each `node`, given undirected (`source`, `target`, `weight`) edges.

    As in the Louvain method, steps either merge groups or move individual nodes. Updates are
    applied in parallel and can overshoot, so a step is accepted only if modularity increases.
    Each strategy repeats while its relative gain exceeds `min_relative_gain`, and the search stops
    when no strategy does. The threshold is relative because denser graphs have smaller early gains.
    Results are deterministic: groups grow only along edges and ties are broken by hash.
    The node and group tables scale with the graph, so they stay on the executors.
    """
    spark = edges.sparkSession
    return bind_to_session(
        spark,
        _search(
            bind_to_session(create_no_broadcast_session(spark), edges),
            min_relative_gain,
        ),
    )


def _search(edges: DataFrame, min_relative_gain: float) -> DataFrame:
    symmetric_edges, metrics = save_with_metrics(
        symmetrize_edges(edges), "links", volume=F.sum("weight")
    )
    singletons = symmetric_edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    singletons = singletons.withColumn("group", F.col("node"))
    if not metrics["volume"]:
        return singletons.drop("degree")

    best = _evaluate_clustering(symmetric_edges, singletons, float(metrics["volume"]))
    strategies = (_merge_trees, _move_nodes, _merge_mutual_pairs)
    seeds = itertools.count()
    strategy_cycle = itertools.cycle(strategies)
    stall_count = 0
    strategy = next(strategy_cycle)
    while stall_count < len(strategies):
        candidate = _evaluate_clustering(
            symmetric_edges, strategy(best, next(seeds)), best.total_volume
        )
        gain = round(candidate.modularity - best.modularity, 9)
        best, rejected = (candidate, best) if gain > 0 else (best, candidate)
        rejected.folder.discard()
        made_progress = gain > min_relative_gain * abs(best.modularity)
        strategy, stall_count = (
            (strategy, 0) if made_progress else (next(strategy_cycle), stall_count + 1)
        )
    return best.members().drop("degree")


def _evaluate_clustering(
    edges: DataFrame, members: DataFrame, total_volume: float
) -> _Clustering:
    folder = WorkFolder(edges.sparkSession, "grouping")
    members = save_table(
        members.select("node", "group", "degree"), "members", folder.path
    )
    node_group_weights = (
        lookup_join(
            edges, members.select("node", "group").toDF("target", "other"), ["target"]
        )
        .selectExpr("source AS node", "other", "weight")
        .unionByName(members.selectExpr("node", "group AS other", "0L AS weight"))
        .groupBy("node", "other")
        .agg(*sums("weight"))
    )
    member_weights = save_table(
        lookup_join(node_group_weights, members, ["node"]), "ties", folder.path
    )
    internal_weight = F.sum(F.when(F.col("group") == F.col("other"), F.col("weight")))
    volumes, metrics = save_with_metrics(
        member_weights.groupBy("group").agg(
            F.sum("weight").alias("volume"), internal_weight.alias("inside")
        ),
        "volumes",
        folder.path,
        modularity=F.sum(
            F.col("inside") / total_volume - (F.col("volume") / total_volume) ** 2
        ),
    )
    return _Clustering(
        member_weights,
        volumes.drop("inside"),
        total_volume,
        metrics["modularity"],
        folder,
    )


def _best_neighbour(gain: Column, source_col: str, seed: int) -> Column:
    """Select the `other` with the highest gain, using a tiebreaker that is symmetric per edge."""
    tiebreaker = F.xxhash64(
        F.least(source_col, "other"), F.greatest(source_col, "other"), F.lit(seed)
    )
    return F.max(F.struct(gain, tiebreaker, "other"))["other"]


def _find_merge_partners(grouping: _Clustering, seed: int) -> DataFrame:
    """Find each group's highest-gain merge `partner`, with that partner's own choice as `next`."""
    group_edges = grouping.ties.where(F.col("group") != F.col("other"))
    group_edges = group_edges.groupBy("group", "other").agg(*sums("weight"))
    gain = F.col("weight") - F.col("group_volume") / grouping.total_volume * F.col(
        "other_volume"
    )
    partners = (
        grouping.with_volume(grouping.with_volume(group_edges, "group"), "other")
        .where(gain > 0)
        .groupBy("group")
        .agg(_best_neighbour(gain, "group", seed).alias("partner"))
    )
    return lookup_join(partners, partners.toDF("partner", "next"), ["partner"], "left")


def _merge_groups(
    grouping: _Clustering, seed: int, fallback_group: Column
) -> DataFrame:
    """Merge mutual partners and assign groups with a non-mutual partner to `fallback_group`."""
    mutual_group = F.when(F.col("next") == F.col("group"), F.least("group", "partner"))
    merges = _find_merge_partners(grouping, seed).select(
        "group", mutual_group.otherwise(fallback_group).alias("merged")
    )
    members = lookup_join(grouping.members(), merges, ["group"], "left")
    resolved = lookup_join(members, merges.toDF("merged", "final"), ["merged"], "left")
    return resolved.withColumn("group", F.coalesce("final", "group"))


def _merge_trees(grouping: _Clustering, seed: int) -> DataFrame:
    """Merge each group into its partner, so all groups that select a hub merge in one step."""
    return _merge_groups(grouping, seed, F.col("partner"))


def _merge_mutual_pairs(grouping: _Clustering, seed: int) -> DataFrame:
    """Merge only mutual partners, which converges more slowly but never reduces modularity."""
    return _merge_groups(grouping, seed, F.col("group"))


def _move_nodes(grouping: _Clustering, seed: int) -> DataFrame:
    """Move half of the nodes to their best group; moving all at once would cause oscillation."""
    degree = F.col("degree")
    is_current_group = F.col("other") == F.col("group")
    volume_without_node = F.col("other_volume") - F.when(
        is_current_group, degree
    ).otherwise(0)
    gain = F.col("weight") - degree / grouping.total_volume * volume_without_node
    candidates = grouping.ties.where(
        is_current_group | (F.xxhash64("node", F.lit(seed)) < 0)
    )
    best_group = _best_neighbour(gain, "node", seed).alias("group")
    return (
        grouping.with_volume(candidates, "other")
        .groupBy("node", "degree")
        .agg(best_group)
    )
