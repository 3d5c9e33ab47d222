"""Exact Jaccard similarity self-join of documents on their word shingles.

A single signature tree over the whole corpus would have saturated bitmaps a few levels above its
leaves. Spark therefore first assigns the sets to blocks, such that any two similar sets share a
block, and the trees then search tiles of bounded size within each block:

1. Filter out singletons: documents with too many unique shingles to be similar to any other.
2. Deduplicate identical shingle sets, so exact duplicates add no further cost.
3. Apply prefix filtering. Shingles are ordered by ascending frequency, and each maps to the block
   of the first set containing it. A set is assigned only to the blocks of its rarest shingles,
   which excludes common passages.
4. Split large blocks into slices. A tile is one slice or a pair of slices.

No step loses a similar pair. Shingles are compared by 63-bit hashes and sets by 128-bit digests.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridfall.llm.corpus import wrap_with_row_key, map_chunks, row_key, select_texts
from gridfall.llm.loners import find_singletons
from gridfall.llm.signature_tree import Links, find_component_roots, find_similar_pairs
from gridfall.llm.words import SHINGLE_WORDS, Lists, shingle_sets
from gridfall.operators.graph import connected_components
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.session import shuffle_cleanup
from gridfall.storage import WorkFolder

SIMILARITY_THRESHOLD = 0.75
SLICE_WEIGHT = 1 << 18
# A set's weight is its shingle count plus this overhead, which also caps the sets per slice.
_SET_WEIGHT = 256
_PIVOTS = 4


class JaccardJoin:
    """Link documents (`doc_id`, `text`) whose shingle similarity is at least `threshold`.

    The threshold is inclusive and texts are never truncated. Null, empty and blank texts have no
    shingles and never match. Rows with null or duplicate ids are treated as ordinary documents,
    each with its own result row, and null ids sort last. Extra columns are ignored, and an empty
    table gives empty results. `slice_weight` controls task size and does not affect results. The
    constructor eagerly runs the steps up to block assignment, which all methods share.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = SIMILARITY_THRESHOLD,
        width: int = SHINGLE_WORDS,
        slice_weight: int = SLICE_WEIGHT,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._slice_weight = slice_weight
        texts = select_texts(documents)
        with shuffle_cleanup(documents.sparkSession):
            self._loners = save_table(
                find_singletons(texts, self._threshold, width), "loners"
            )
            candidates = texts.join(self._loners.hint("shuffle_hash"), "doc_id", "anti")
            self._members, self._sets = _distinct_sets(candidates, width)
            self._seats = save_table(_seats(self._sets, self._threshold), "seats")

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (smallest reachable id) per document.

        The cost is linear in the size of a group of duplicates or near duplicates.
        """
        return self._per_document(self._component_ids(), component_id=F.col("doc_id"))

    def with_components(self, df: DataFrame) -> DataFrame:
        """Add `component_id` to a DataFrame whose `key` column holds a document's `row_key`.

        Unlike a join with `components`, this distinguishes rows with null or duplicate ids. A
        component with only null ids is identified by the hash of one of its texts.
        """
        member_leaders = lookup_join(
            self._members.select("key", "set_id").distinct(), self._leaders, ["set_id"]
        )
        leader = F.coalesce("leader", "key")
        component_id = F.coalesce(leader["doc_id"], leader["text_hash"])
        joined = lookup_join(df, member_leaders.drop("set_id"), ["key"], "left")
        return joined.withColumn("component_id", component_id).drop("leader")

    def one_per_component(self) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping the smallest id and all columns."""
        member_leaders = lookup_join(self._members, self._leaders, ["set_id"])
        tombstones = member_leaders.where(F.col("key") != F.col("leader")).select("key")
        # A tombstone has a null row and sorts first within its key, so a single shuffle removes
        # both non-leaders and duplicate rows.
        sort_keys = F.isnotnull("row"), F.xxhash64(F.col("row").cast("string"))
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(*sort_keys))
        rows = wrap_with_row_key(self._documents).unionByName(
            tombstones, allowMissingColumns=True
        )
        first_rows = rows.withColumn("place", row_number).where("place = 1")
        return first_rows.where(F.isnotnull("row")).select("row.*")

    def membership(self) -> DataFrame:
        """Return each `doc_id`, its `n_shingles` and `class_id` (smallest id with the same set)."""
        classes = self._sets.select("set_id", F.col("leader.doc_id").alias("class_id"))
        return self._per_document(classes, class_id=F.col("doc_id"))

    def pairs(self) -> DataFrame:
        """Return all similar pairs of `membership` classes: `first_id`, `second_id` and `jaccard`.

        The number of pairs is quadratic in the size of a group of distinct near duplicates.
        """
        pairs = self._linked_sets
        for side in ("first", "second"):
            ids = self._sets.select("set_id", "leader.doc_id").toDF(side, f"{side}_id")
            pairs = lookup_join(pairs, ids, [side])
        ids = F.array_sort(F.array("first_id", "second_id"))
        return pairs.select(
            ids[0].alias("first_id"), ids[1].alias("second_id"), "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return `components` plus each document's degree, `n_links`. As expensive as `pairs`."""
        directed_edges = self._linked_sets.selectExpr(
            "stack(2, first, second, second, first)"
        )
        copy_counts = self._sets.select("set_id", "copies")
        neighbours = lookup_join(
            directed_edges.toDF("owner", "set_id"), copy_counts, ["set_id"]
        )
        links = neighbours.select("owner", "copies").union(
            copy_counts.selectExpr("set_id", "copies - 1")
        )
        degrees = links.groupBy("owner").sum("copies").toDF("set_id", "n_links")
        per_set = degrees.join(self._component_ids(), "set_id")
        return self._per_document(
            per_set, component_id=F.col("doc_id"), n_links=F.lit(0)
        )

    def _component_ids(self) -> DataFrame:
        return self._leaders.select(
            "set_id", F.col("leader.doc_id").alias("component_id")
        )

    def _per_document(self, per_set: DataFrame, **defaults: Column) -> DataFrame:
        members = self._members.select("key.doc_id", "n_shingles", "set_id")
        rows = lookup_join(members, per_set, ["set_id"], "left").unionByName(
            self._loners, True
        )
        values = (
            F.coalesce(name, default).alias(name) for name, default in defaults.items()
        )
        return rows.select("doc_id", "n_shingles", *values)

    @cached_property
    def _linked_sets(self) -> DataFrame:
        tiles = _assign_tiles(self._sliced(self._seats))
        links = self._search(
            tiles, _build_link_table, "first long, second long, jaccard double"
        )
        return save_table(links.distinct(), "links")

    @cached_property
    def _leaders(self) -> DataFrame:
        """Map each `set_id` to its `leader`, the smallest document key in its component."""
        edges = self._spanning_links().where("set_id != root").select("set_id", "root")
        components = connected_components(edges.toDF("source", "target")).toDF(
            "set_id", "group"
        )
        sets = self._sets.select("set_id", "leader").join(components, "set_id", "left")
        sets = save_table(
            sets.withColumn("group", F.coalesce("group", "set_id")), "grouped_sets"
        )
        leaders = sets.groupBy("group").agg(
            _min_key_nulls_last("leader").alias("leader")
        )
        return lookup_join(sets.drop("leader"), leaders, ["group"]).select(
            "set_id", "leader"
        )

    def _spanning_links(self) -> DataFrame:
        """Return just enough (`set_id`, `root`) edges to preserve the connected components.

        Each slice is first searched together with a few pivots from its block. Sets connected to
        the block's most common root are marked `settled`, as further edges among them would be
        redundant. Only the remaining sets are compared with the rest of the block.
        """
        schema = "block long, set_id long, root long"
        sliced, metrics = save_with_metrics(
            self._sliced(self._seats), "slices", most=F.max("slices")
        )
        diagonal_tiles = sliced.withColumns(
            {"low": F.col("slice"), "high": F.col("slice")}
        )
        if (metrics["most"] or 0) <= 1:
            return self._search(diagonal_tiles, _build_root_table, schema)

        multi_slice = sliced.where("slices > 1")
        rank = F.row_number().over(Window.partitionBy("block").orderBy("set_id"))
        pivots = (
            multi_slice.withColumn("rank", rank)
            .where(F.col("rank") <= _PIVOTS)
            .drop("rank")
        )
        pivot_replicas = pivots.withColumn(
            "low", F.expr("explode(sequence(0L, slices - 1))")
        )
        tiles = diagonal_tiles.union(
            pivot_replicas.where("low != slice").withColumn("high", F.col("low"))
        )
        roots = save_table(self._search(tiles, _build_root_table, schema), "roots")

        root_counts = roots.groupBy("block", "root").count()
        top_roots = root_counts.groupBy("block").agg(
            F.max(F.struct("count", "root"))["root"].alias("root")
        )
        settled = lookup_join(roots, top_roots, ["block", "root"]).distinct()
        flagged = multi_slice.join(settled, ["block", "set_id"], "left").select(
            "block", "set_id", "n_shingles", F.isnotnull("root").alias("settled")
        )
        tiles = _assign_tiles(self._sliced(save_table(flagged, "judged_seats")))
        return roots.union(self._search(tiles, _build_root_table, schema))

    def _sliced(self, assignments: DataFrame) -> DataFrame:
        """Hash-partition each block into `slices`. Unsettled sets go to the first `open` slices."""
        is_settled = F.col("settled")
        set_hash = F.xxhash64("set_id")

        def count_slices(condition: Column) -> Column:
            weight = F.when(condition, F.col("n_shingles") + _SET_WEIGHT).otherwise(0)
            return F.ceil(F.sum(weight) / self._slice_weight)

        block_stats = assignments.groupBy("block").agg(
            F.count("*").alias("seats"),
            count_slices(~is_settled).alias("open"),
            (count_slices(~is_settled) + count_slices(is_settled)).alias("slices"),
        )
        settled_slice = F.col("open") + F.pmod(
            set_hash, F.col("slices") - F.col("open")
        )
        return lookup_join(
            assignments, block_stats.where("seats > 1 AND open > 0"), ["block"]
        ).withColumn(
            "slice",
            F.when(is_settled, settled_slice).otherwise(F.pmod(set_hash, "open")),
        )

    def _search(
        self, tiles: DataFrame, build_result: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Run the signature tree search on each tile (slices `low` and `high` of a block)."""
        threshold = self._threshold

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("set_id")
            low = tile["low"][0].as_py()
            high = tile["high"][0].as_py()
            left_mask = None if low == high else tile["slice"].to_numpy() == low
            sets = Lists.of_arrow(tile["shingles"])
            return build_result(
                tile, sets.sizes, find_similar_pairs(sets, threshold, left_mask)
            )

        assignments = tiles.select("block", "low", "high", "slice", "set_id")
        with_shingles = lookup_join(
            assignments, self._sets.select("set_id", "shingles"), ["set_id"]
        )
        return with_shingles.groupBy("block", "low", "high").applyInArrow(
            search_tile, schema
        )


def _distinct_sets(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return each document's `key`, `n_shingles` and `set_id`, and the distinct non-empty sets."""

    def shingle_chunk(chunk: pa.RecordBatch) -> dict:
        sets = shingle_sets(chunk["text"], width)
        return {
            "key": chunk["key"],
            "digest": [xxh3_128_digest(shingles) for shingles in sets.parts()],
            "n_shingles": sets.sizes,
            "shingles": sets.to_arrow(),
        }

    schema = (
        "key struct<doc_id: long, text_hash: long>, digest binary, n_shingles long,"
        " shingles array<long>"
    )
    with WorkFolder(texts.sparkSession, "shingled") as folder:
        shingled = map_chunks(
            texts.select(row_key().alias("key"), "text"), shingle_chunk, schema
        )
        shingled = save_table(shingled, "shingled", folder)
        sets = shingled.where("n_shingles > 0").groupBy("digest", "n_shingles")
        sets = sets.agg(
            F.first("shingles").alias("shingles"),
            F.count("*").alias("copies"),
            _min_key_nulls_last("key").alias("leader"),
        )
        sets = save_table(
            sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
        )
        members = lookup_join(
            shingled.drop("shingles"),
            sets.select("digest", "set_id"),
            ["digest"],
            "left",
        )
        return save_table(members.drop("digest"), "members"), sets


def _seats(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to blocks using prefix filtering.

    The rarest shingle shared by two similar sets precedes all their other shared shingles. A set
    therefore needs a shingle's block only if the suffix starting there can meet the threshold.
    """
    postings = sets.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("block")
    )
    shared_postings = lookup_join(
        postings, shingle_stats.where("holders > 1"), ["shingle"]
    )
    posting_counts = shared_postings.groupBy(
        "set_id", "n_shingles", "holders", "block"
    ).count()
    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("block")
    )
    return (
        posting_counts.withColumn("remaining", F.sum("count").over(suffix_window))
        .where(
            f"remaining * {threshold.denominator} >= n_shingles * {threshold.numerator}"
        )
        .select("block", "set_id", "n_shingles")
        .distinct()
        .withColumn("settled", F.lit(False))
    )


def _assign_tiles(sliced: DataFrame) -> DataFrame:
    """Replicate each set to the tiles of its slice, skipping tiles with only settled sets."""
    partner_slices = F.expr("explode(sequence(0L, if(settled, open, slices) - 1))")
    return sliced.withColumn("partner", partner_slices).withColumns(
        {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
    )


def _build_root_table(
    tile: pa.Table, sizes: np.ndarray, links: Iterator[Links]
) -> pa.Table:
    roots = tile["set_id"].take(find_component_roots(len(sizes), links))
    return tile.select(["block", "set_id"]).append_column("root", roots)


def _build_link_table(
    tile: pa.Table, sizes: np.ndarray, links: Iterator[Links]
) -> pa.Table:
    first, second, overlap = np.hstack([np.empty((3, 0), np.int64), *links])
    return pa.table(
        {
            "first": tile["set_id"].take(np.minimum(first, second)),
            "second": tile["set_id"].take(np.maximum(first, second)),
            "jaccard": overlap / (sizes[first] + sizes[second] - overlap),
        }
    )


def _min_key_nulls_last(key_col: str) -> Column:
    return F.min(F.struct(F.isnull(f"{key_col}.doc_id"), F.col(key_col).alias("key")))[
        "key"
    ]
