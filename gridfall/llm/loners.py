"""Cheaply identify singletons: documents with too many unique shingles to have a near duplicate.

Most documents in a corpus are singletons. Shingles are shuffled as packed arrays, one row per chunk
of documents and hash range, and are deduplicated within each chunk first. Only confirmed singletons
are reported, so any other document simply falls back to the more expensive comparison.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridfall.llm.corpus import BUCKET_TEXT_BYTES, bucket_count, chunks, map_chunks
from gridfall.llm.words import Lists, shingle_sets

# `owners` are row indices within a chunk. One row per chunk holds the `doc_ids` and their `sizes`.
_PROBE_RESULT_SCHEMA = (
    "chunk binary, owners array<int>, doc_ids array<long>, sizes array<long>"
)
_MULTIPLE_OWNERS = -1


def find_singletons(texts: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return `doc_id` and `n_shingles` of documents with a unique id and no match at `threshold`.

    A document qualifies if more than 1 - threshold of its shingles are confirmed unique. To find
    enough, 1.5 times that fraction is probed. The lowest hashes are chosen, so a probed shingle is
    probed in every document that contains it.
    """

    def confirm_singletons(probe_results: pa.Table) -> pa.Table:
        sizes = Lists.of_arrow(probe_results["sizes"]).values
        unique_counts = np.bincount(
            Lists.of_arrow(probe_results["owners"]).values, minlength=len(sizes)
        )
        max_overlap = sizes - unique_counts[: len(sizes)]
        doc_sizes = pa.table(
            {"doc_id": pc.list_flatten(probe_results["doc_ids"]), "n_shingles": sizes}
        )
        return doc_sizes.filter(
            max_overlap * threshold.denominator < sizes * threshold.numerator
        )

    probe_results = (
        build_shingle_probes(texts, threshold, width)
        .groupBy("bucket")
        .applyInArrow(_filter_unique_shingles, _PROBE_RESULT_SCHEMA)
    )
    singletons = probe_results.groupBy("chunk").applyInArrow(
        confirm_singletons, "doc_id long, n_shingles long"
    )
    unique_ids = texts.groupBy("doc_id").count().where("count = 1")
    return singletons.join(unique_ids, "doc_id", "semi").distinct()


def build_shingle_probes(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the `shingles` to probe for each `chunk` of texts, with one row per hash `bucket`.

    The chunk id depends on the chunk's content, so task retries cannot mix up the probe results. It
    also depends on the partition id, so identical chunks from a very large group of duplicates do
    not all end up in one task.
    """
    max_hash = int(
        min(1, Fraction(3, 2) * (1 - threshold)) * (np.iinfo(np.int64).max - 1)
    )
    num_buckets = bucket_count(texts)

    def build_chunk_probes(batch: pa.RecordBatch) -> dict:
        sizes, shingles, owners = _probed_shingles(batch["text"], width, max_hash)
        bucket_ids = shingles // (max_hash // num_buckets + 1)
        bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        offsets = np.append(bucket_starts, len(shingles))
        chunk_id = xxh3_128_digest(
            shingles.tobytes() + owners.tobytes(), batch["task"][0].as_py()
        )
        metadata_row = int.from_bytes(chunk_id) % max(len(bucket_starts), 1)
        metadata_offsets = np.where(
            np.arange(len(offsets)) > metadata_row, len(sizes), 0
        ).astype(np.int32)
        return {
            "bucket": bucket_ids[bucket_starts],
            "shingles": Lists(shingles, offsets).to_arrow(),
            "chunk": [chunk_id] * len(bucket_starts),
            "owners": Lists(owners, offsets).to_arrow(),
            "doc_ids": pa.ListArray.from_arrays(metadata_offsets, batch["doc_id"]),
            "sizes": pa.ListArray.from_arrays(metadata_offsets, sizes),
        }

    with_partition_id = texts.withColumn("task", F.spark_partition_id())
    return map_chunks(
        with_partition_id,
        build_chunk_probes,
        f"bucket long, shingles array<long>, {_PROBE_RESULT_SCHEMA}",
        BUCKET_TEXT_BYTES,
    )


def _probed_shingles(
    texts: pa.Array, width: int, max_hash: int
) -> tuple[np.ndarray, ...]:
    """Return per-text shingle counts, the distinct shingles up to `max_hash`, and their owner rows."""
    sizes, shingles, owners = [], [], []
    for chunk_slice in chunks(texts):
        sets = shingle_sets(texts[chunk_slice], width)
        probed = sets.where(sets.values <= max_hash)
        sizes.append(sets.sizes)
        shingles.append(probed.values)
        owners.append((probed.rows + chunk_slice.start).astype(np.int32))
    shingles, indices, doc_counts = _distinct(np.concatenate(shingles))
    owners = np.where(
        doc_counts == 1, np.concatenate(owners)[indices], _MULTIPLE_OWNERS
    )
    return np.concatenate(sizes), shingles, owners


def _filter_unique_shingles(probes: pa.Table) -> pa.Table:
    """Keep the owners of shingles that occur in exactly one document across all chunks."""
    owners = Lists.of_arrow(probes["owners"])
    _, indices, chunk_counts = _distinct(Lists.of_arrow(probes["shingles"]).values)
    is_unique = np.zeros(len(owners.values), bool)
    is_unique[indices[chunk_counts == 1]] = True
    confirmed_owners = owners.where(
        is_unique & (owners.values != _MULTIPLE_OWNERS)
    ).to_arrow()
    return probes.select(["chunk", "doc_ids", "sizes"]).add_column(
        1, "owners", confirmed_owners
    )


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values, the index of one occurrence of each, and their counts."""
    order = np.argsort(values)
    run_starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return (
        values[order[run_starts]],
        order[run_starts],
        np.diff(run_starts, append=len(values)),
    )
