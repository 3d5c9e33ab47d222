"""Benchmark decontamination: find documents that contain exact or fuzzy matches of test items."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.llm.corpus import (
    wrap_with_row_key,
    map_chunks,
    row_key,
    apply_text_udf,
    select_texts,
)
from gridfall.llm.edit_matching import PassageMatcher
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.operators.stored import create_empty_df

ERROR_RATE = 0.1
MIN_CHARS = 16
BLOCK_CHARS = 2_000_000

_MATCH_SCHEMA = "key struct<doc_id: long, text_hash: long>, item_id long, distance long"


class ContaminationDetector:
    """Detect benchmark items (`item_id`, `text`) in documents (`doc_id`, `text`).

    Full texts are compared after case folding and collapsing whitespace. An item matches if a
    substring of the document is within `error_rate` edits per item character, rounded down. Items
    shorter than `min_chars` would match substrings by chance, so they must equal the whole
    document. Null and blank items never match, and null and blank documents are clean. Rows with
    null or duplicate ids are evaluated on their own text, duplicate items count once, extra
    columns are ignored, and either table may be empty.

    The search runs eagerly in the constructor. Items are broadcast in blocks of about
    `block_chars` characters, and each block scans the documents once.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        error_rate: float = ERROR_RATE,
        min_chars: int = MIN_CHARS,
        block_chars: int = BLOCK_CHARS,
    ):
        if not 0 <= error_rate < 1:
            raise ValueError("The error rate must be at least 0 and below 1.")
        passage = apply_text_udf(_normalise_texts, "string", "text").alias("passage")
        items = benchmark.select(F.col("item_id").cast("long"), passage).distinct()
        items = items.where(F.col("passage") != "")
        items, metrics = save_with_metrics(
            items, "items", chars=F.sum(F.length("passage"))
        )
        num_blocks = math.ceil((metrics["chars"] or 0) / block_chars)

        texts = select_texts(documents).select(row_key().alias("key"), "text")
        item_block = F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_blocks))
        block_matches = [
            _search(texts, items.where(item_block == block_id), error_rate, min_chars)
            for block_id in range(num_blocks)
        ]
        self._documents = documents
        self._matches = reduce(
            DataFrame.union,
            block_matches,
            create_empty_df(texts.sparkSession, _MATCH_SCHEMA),
        )

    def matches(self) -> DataFrame:
        """Return `doc_id`, `item_id` and the minimum edit `distance` per row and matched item."""
        return self._matches.select("key.doc_id", "item_id", "distance")

    def report(self) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items`, `closest_item` and its `distance` per row.

        Ties on distance are broken by the smallest item id.
        """
        match_stats = self._matches.distinct().groupBy("key")
        match_stats = match_stats.agg(
            F.count("*").alias("n_items"),
            F.min(F.struct("distance", "item_id")).alias("closest"),
        )
        return lookup_join(
            wrap_with_row_key(self._documents).select("key"),
            match_stats,
            ["key"],
            "left",
        ).select(
            "key.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.col("closest.item_id").alias("closest_item"),
            "closest.distance",
        )

    def clean_documents(self) -> DataFrame:
        """Return the rows that match no benchmark item, with all their columns."""
        contaminated_keys = save_table(
            self._matches.select("key").distinct(), "tainted"
        )
        return (
            wrap_with_row_key(self._documents)
            .join(contaminated_keys, "key", "anti")
            .select("row.*")
        )


def normalised(text: str) -> str:
    return " ".join(text.casefold().split())


def _normalise_texts(texts: pa.Array) -> pa.Array:
    return pa.array(map(normalised, texts.to_pylist()), pa.string())


class _BenchmarkBlock:
    """Search index over one block of (item id, normalised passage) pairs."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_chars: int
    ):
        self._long_ids, passages = [], []
        self._short_ids = defaultdict(list)
        for item_id, passage in items:
            if len(passage) < min_chars:
                self._short_ids[passage].append(item_id)
            else:
                self._long_ids.append(item_id)
                passages.append(passage)
        self._matcher = PassageMatcher(passages, error_rate)

    def occurrences(self, text: str) -> Iterator[tuple[int | None, int]]:
        """Yield the id and minimum edit distance of each item found in a normalised text."""
        for item_id in self._short_ids.get(text, ()):
            yield item_id, 0
        if self._long_ids:
            for passage_idx, distance in self._matcher.search(text).items():
                yield self._long_ids[passage_idx], distance


def _search(
    texts: DataFrame, block: DataFrame, error_rate: float, min_chars: int
) -> DataFrame:
    items = block.collect()
    if not items:
        return create_empty_df(texts.sparkSession, _MATCH_SCHEMA)
    broadcast_block = texts.sparkSession.sparkContext.broadcast(
        _BenchmarkBlock(items, error_rate, min_chars)
    )

    def search_chunk(chunk: pa.RecordBatch) -> dict:
        hits = [
            (row_idx, item_id, distance)
            for row_idx, text in enumerate(chunk["text"].to_pylist())
            for item_id, distance in broadcast_block.value.occurrences(normalised(text))
        ]
        row_indices, item_ids, distances = zip(*hits) if hits else ((), (), ())
        keys = chunk["key"].take(pa.array(row_indices, pa.int64()))
        return {"key": keys, "item_id": item_ids, "distance": distances}

    matches = save_table(map_chunks(texts, search_chunk, _MATCH_SCHEMA), "matches")
    broadcast_block.destroy()
    return matches
