"""Connected components for graphs with highly skewed node degrees."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import IterationState, save_table


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (`source`, `target`) edge in both directions."""
    attribute_cols = (
        name for name in edges.columns if name not in ("source", "target")
    )
    endpoints = F.expr("stack(2, source, target, target, source) AS (source, target)")
    return edges.select(endpoints, *attribute_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `group` label to each `node`, given undirected (`source`, `target`) edges.

    Uses randomized contraction, after Boegeholz, Brand and Todor (2020): each node maps to the
    neighbour, or that neighbour's neighbour, with the lowest hash. A star contracts in one pass and
    a path shrinks by a constant factor, so the number of passes is logarithmic in its length.
    """
    edge_state = IterationState("edges")
    edges, metrics = edge_state.advance(
        edges.select("source", "target"), count=F.count("*")
    )
    contractions = []
    for seed in itertools.count():
        contractions.append(
            save_table(_build_contraction_mapping(edges, seed), "contraction")
        )
        for endpoint in ("source", "target"):
            mapped_edges = lookup_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = mapped_edges.withColumn(endpoint, F.col("group")).drop("group")
        group_edges = edges.where(F.col("source") != F.col("target")).select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        edges, metrics = edge_state.advance(group_edges.distinct(), count=F.count("*"))
        if not metrics["count"]:
            break

    groups = contractions.pop()
    for contraction in reversed(contractions):
        resolved = lookup_join(
            contraction, groups.toDF("group", "final"), ["group"], "left"
        )
        groups = resolved.select("node", F.coalesce("final", "group").alias("group"))
    return groups


def label_components(members: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node of its `group` as `name`, and the group's `size`."""
    members = save_table(members.select("node", "group"), "members")
    groups = members.groupBy("group").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return lookup_join(members, groups, ["group"]).select("node", "name", "size")


def _build_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("hash"),
            F.col(node_col).alias("node"),
        )

    min_neighbours = (
        symmetrize_edges(edges)
        .groupBy("source")
        .agg(F.min(hash_sort_key("target"))["node"])
    )
    two_hops = lookup_join(
        min_neighbours.toDF("node", "next"),
        min_neighbours.toDF("next", "after"),
        ["next"],
    )
    return two_hops.select(
        "node",
        F.least(hash_sort_key("next"), hash_sort_key("after"))["node"].alias("group"),
    )
