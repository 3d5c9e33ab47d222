"""Best-fit bin packing of documents into training sequences, separating similar documents."""

import math
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.llm.corpus import row_key, apply_text_udf
from gridfall.llm.fingerprints import fingerprint
from gridfall.llm.jaccard import JaccardJoin
from gridfall.llm.words import split_words
from gridfall.operators.lineage import save_with_metrics
from gridfall.operators.repeat import repeat_rows
from gridfall.session import ship_package

SEQUENCE_CAPACITY = 2048
MAX_PIECES_PER_SOURCE = 2
SHARD_PIECES = 4096

_PIECE_COLUMNS = ("doc_id", "source", "cluster", "first_token", "n_tokens")


@dataclass
class _Bin:
    """An open bin. The `sources` and `clusters` bitmasks flag those that have reached their limit."""

    number: int
    room: int
    sources: int = 0
    clusters: int = 0
    source_counts: dict[int, int] = field(default_factory=dict)


class BestFitPacker:
    """Keeps bins sorted by remaining capacity. Sources and clusters are small integers or None."""

    def __init__(self, capacity: int, max_per_source: int):
        self._capacity = capacity
        self._per_source = max_per_source
        self._open: list[tuple[int, int, _Bin]] = []
        self._count = 0

    def place(
        self, size: int, source: int | None, cluster: int | None
    ) -> tuple[int, int]:
        """Place a piece in the best-fitting eligible bin and return the bin number and offset."""
        source_bit = 0 if source is None else 1 << source
        cluster_bit = 0 if cluster is None else 1 << cluster
        best_bin = self._take_tightest(size, source_bit, cluster_bit)
        offset = self._capacity - best_bin.room
        best_bin.room -= size
        best_bin.clusters |= cluster_bit
        best_bin.source_counts[source] = best_bin.source_counts.get(source, 0) + 1
        if best_bin.source_counts[source] == self._per_source:
            best_bin.sources |= source_bit
        insort(self._open, (best_bin.room, best_bin.number, best_bin))
        return best_bin.number, offset

    def _take_tightest(self, size: int, source_bit: int, cluster_bit: int) -> _Bin:
        for index in range(bisect_left(self._open, (size,)), len(self._open)):
            candidate = self._open[index][2]
            if not (candidate.sources & source_bit or candidate.clusters & cluster_bit):
                del self._open[index]
                return candidate
        self._count += 1
        return _Bin(self._count - 1, self._capacity)


def pack(
    items: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_per_source: int = MAX_PIECES_PER_SOURCE,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack items (`doc_id`, `source`, `cluster`, `n_tokens`) into bins of `capacity` tokens.

    A bin holds at most one piece per duplicate `cluster` and `max_per_source` pieces per `source`;
    null values are exempt from these limits. Only items longer than a bin are split, into full
    pieces and a remainder. The output has one row per piece: the item's columns, with the piece's
    own `first_token` and `n_tokens`, followed by its `bin_id` and its `offset` in the bin.

    Pieces are hash-partitioned into shards of about `shard_pieces`, which spreads a large source or
    cluster evenly. Each shard is packed longest piece first, starting with the sources and clusters
    that need over half of its bins, since too few bins would have space for them later. Ties are
    broken by lowest id and oldest bin, so the result does not depend on input order. Null and
    duplicate ids are packed like any others, and a null or negative length is treated as 0. Extra
    columns are ignored, and empty input returns no rows.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError(
            "The capacity, the pieces per source and the shard size must be positive."
        )
    ship_package(items.sparkSession)
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    item_counts = items.groupBy("doc_id", "source", "cluster", length).agg(
        F.count("*").alias("copies")
    )
    total_pieces = F.sum(
        F.col("copies") * F.greatest(F.ceil(F.col("length") / capacity), F.lit(1))
    )
    item_counts, metrics = save_with_metrics(item_counts, "items", pieces=total_pieces)
    num_shards = max(1, math.ceil((metrics["pieces"] or 0) / shard_pieces))

    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)
    )
    pieces = (
        repeat_rows(item_counts, "doc_id")
        .withColumn("first_token", F.explode(starts))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("first_token"), F.lit(capacity))
        )
    )
    shard = F.pmod(F.xxhash64(*_PIECE_COLUMNS, "copy_index"), F.lit(num_shards))
    sharded = pieces.select(*_PIECE_COLUMNS, shard.alias("shard"))

    def pack_shard(rows: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in _PIECE_COLUMNS[:-1]]
        rows = rows.sort_by([("n_tokens", "descending"), *tie_breakers])
        bins_needed = pc.sum(rows["n_tokens"]).as_py() / capacity
        group_bins_needed = np.maximum(
            _value_frequencies(rows["source"]) / max_per_source,
            _value_frequencies(rows["cluster"]),
        )
        rows = rows.take(
            np.argsort(group_bins_needed <= max(1, bins_needed / 2), kind="stable")
        )
        sizes = rows["n_tokens"].to_pylist()
        first_bin = rows["shard"][0].as_py()
        sources = _dictionary_encode(rows["source"])
        clusters = _dictionary_encode(rows["cluster"])
        bin_numbers, offsets = zip(
            *map(
                BestFitPacker(capacity, max_per_source).place, sizes, sources, clusters
            )
        )
        bin_ids = pa.array(
            [first_bin + bin_number * num_shards for bin_number in bin_numbers]
        )
        packed = rows.drop_columns("shard").append_column("bin_id", bin_ids)
        return packed.append_column("offset", pa.array(offsets))

    schema = (
        sharded.drop("shard")
        .schema.toNullable()
        .add("bin_id", "long")
        .add("offset", "long")
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_per_source: int = MAX_PIECES_PER_SOURCE,
) -> DataFrame:
    """Compute lengths and clusters for documents (`doc_id`, `text`, `source`), then `pack` them.

    A text's tokens are its words plus one separator, so a null or empty text takes one token. Its
    cluster is its `duplicate_cluster`, which is sufficient once near duplicates have been removed.
    Otherwise, use `pack_separating_near_duplicates`.
    """
    items = documents.select(
        "doc_id",
        "source",
        duplicate_cluster("text").alias("cluster"),
        apply_text_udf(_count_tokens, "bigint", "text").alias("n_tokens"),
    )
    return pack(items, capacity, max_per_source)


def pack_separating_near_duplicates(
    documents: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_per_source: int = MAX_PIECES_PER_SOURCE,
) -> DataFrame:
    """Pack like `pack_documents`, using `JaccardJoin` connected components as the clusters.

    Documents that are direct or transitive near duplicates never share a bin. A text without words
    has no cluster.
    """
    n_tokens = apply_text_udf(_count_tokens, "bigint", "text").alias("n_tokens")
    doc_lengths = documents.select("doc_id", "source", row_key().alias("key"), n_tokens)
    items = JaccardJoin(documents).with_components(doc_lengths)
    cluster = F.when(F.col("n_tokens") > 1, F.col("component_id"))
    return pack(items.withColumn("cluster", cluster), capacity, max_per_source)


def duplicate_cluster(text: Column | str) -> Column:
    """Return a text's minimum shingle hash (MinHash), or null if it has no words.

    Exact duplicates always share it; near duplicates do with probability equal to their Jaccard
    similarity.
    """
    return F.get(fingerprint(text, size=1), 0)


def _count_tokens(texts: pa.Array) -> pa.Array:
    offsets = split_words(texts).offsets
    return pa.array(offsets[1:] - offsets[:-1] + 1)


def _value_frequencies(values: pa.ChunkedArray) -> np.ndarray:
    """Return the frequency of each row's value, or 0 for null."""
    codes = _dictionary_encode(values)
    counts = Counter(code for code in codes if code is not None)
    return np.array([counts[code] for code in codes])


def _dictionary_encode(values: pa.ChunkedArray) -> list[int | None]:
    return pc.dictionary_encode(values.combine_chunks()).indices.to_pylist()
