"""Iterative message passing over a graph without reshuffling its edges."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfall.operators.lineage import save_with_metrics
from gridfall.session import create_non_adaptive_session, bind_to_session

EDGES_PER_TASK = 2_000_000
MIN_LINKS_PER_TASK = 8_000
MAX_HUBS = 100_000


class CachedEdges:
    """Cached (`source`, `target`) edges of a graph that stores each edge in both directions.

    Every node also receives its own values through a self-loop, flagged `is_loop` and null in the
    other edge columns. Each iteration therefore reads the previous values only once, and several
    iterations can be chained into one job.
    """

    def __init__(self, links: DataFrame, hubs: DataFrame | None):
        self._links = links
        self._hubs = hubs

    def nodes(self) -> DataFrame:
        return self._links.select(F.col("source").alias("node")).distinct()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join each edge with its source's `node_values` and rename `target` to `node`."""
        node_values = node_values.withColumnRenamed("node", "source")
        if self._hubs is not None:
            node_values = _replicate_across_shards(node_values, self._hubs)
        messages = self._links.join(node_values, self._key("source", "source"))
        return messages.withColumnRenamed("target", "node")

    def own(self, value_col: str) -> Column:
        """Return the receiving node's own `value_col` for each row produced by `send`."""
        receiver_window = Window.partitionBy(*self._key("node", "target"))
        return F.max(F.when(F.col("is_loop"), F.col(value_col))).over(receiver_window)

    def _key(self, node_col: str, endpoint: str) -> list[str]:
        return [node_col] if self._hubs is None else [node_col, f"{endpoint}_shard"]


@contextmanager
def cached_links(links: DataFrame) -> Iterator[CachedEdges]:
    """Partition the edges by source and cache them for the duration of the `with` block.

    Hubs (nodes with more edges than half the target partition size) are salted into shards at both
    edge endpoints. The shard size is at least 1/`MAX_HUBS` of the graph, which bounds the size of
    the broadcast hub table. Because partitions are sized and balanced up front, the edges and all
    DataFrames derived from them use a session from `create_non_adaptive_session`.
    """
    spark = links.sparkSession
    links, edge_metrics = save_with_metrics(links, "links", count=F.count("*"))
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        edge_metrics["count"] // MIN_LINKS_PER_TASK,
    )
    num_partitions = max(
        2, parallelism, math.ceil(edge_metrics["count"] / EDGES_PER_TASK)
    )
    shard_size = max(
        MIN_LINKS_PER_TASK, edge_metrics["count"] / min(2 * num_partitions, MAX_HUBS)
    )
    shard_counts = links.groupBy("source").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    hubs, hub_metrics = save_with_metrics(
        shard_counts.where(F.col("shards") > 1), "hubs", count=F.count("*")
    )
    hubs = hubs if hub_metrics["count"] else None

    self_loops = shard_counts.select(
        "source", F.col("source").alias("target"), F.lit(True).alias("is_loop")
    )
    partition_cols = ["source"]
    if hubs is not None:
        partition_cols.append("source_shard")
        self_loops = _replicate_across_shards(self_loops, hubs).withColumn(
            "target_shard", F.col("source_shard")
        )
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            shard = F.coalesce(
                F.pmod(F.xxhash64(other_endpoint), F.col("shards")), F.lit(0)
            )
            links = links.join(
                F.broadcast(hubs.toDF(endpoint, "shards")), endpoint, "left"
            )
            links = links.withColumn(f"{endpoint}_shard", shard).drop("shards")

    edges = links.unionByName(self_loops, allowMissingColumns=True)
    edges = bind_to_session(
        create_non_adaptive_session(spark, num_partitions), edges
    ).repartition(*partition_cols)
    edges = edges.sortWithinPartitions(*partition_cols).persist()
    try:
        yield CachedEdges(edges, hubs)
    finally:
        edges.unpersist()


def _replicate_across_shards(df: DataFrame, hubs: DataFrame) -> DataFrame:
    shard_ids = F.explode(F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1))
    with_shard_counts = df.join(F.broadcast(hubs), "source", "left")
    return with_shard_counts.withColumn("source_shard", shard_ids).drop("shards")
