"""Distributed n-gram counting and lookup for tables of any size.

A token's key is its hash. A longer n-gram's key combines its last `token` with the key of its
`context` (the preceding tokens). Keys are shuffled as one row per bucket, packed into a binary
column, because Spark copies binary values in bulk but converts arrays element by element.

Intermediate arrays are many times larger than the input text, so each task processes texts in
chunks and buckets in sub-partitions. An n-gram can only be frequent if its prefix and suffix
(n-1)-grams are, so sieves of frequent shorter n-grams prune most rare ones before the shuffle.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.llm.corpus import BUCKET_TEXT_BYTES, chunks, map_chunks
from gridfall.llm.sieve import Sieve
from gridfall.llm.suffix_tree import START, token_stream
from gridfall.llm.words import combine_hashes

# The key of the empty context.
ROOT_CONTEXT_KEY = 0

_PARTS = 4
_PIECE_BYTES = BUCKET_TEXT_BYTES // _PARTS
_LOOKUP_KEYS = 1 << 18


def iter_filtered_ngrams(
    tokens: np.ndarray, max_length: int, sieves: Mapping[int, Sieve]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield end positions and keys per length, dropping n-grams if any sub-gram fails a sieve."""
    ends, keys = np.arange(len(tokens)), tokens
    yield ends, keys
    for length in range(2, max_length + 1):
        ends, contexts = _extend_ngrams(tokens, ends, keys)
        keys = ngram_keys(contexts, tokens[ends], length)
        if length in sieves:
            passing = np.flatnonzero(sieves[length].passes(keys))
            ends, keys = ends[passing], keys[passing]
        yield ends, keys


def extract_ngrams(
    tokens: np.ndarray, length: int, sieves: Mapping[int, Sieve] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and context key of each n-gram of `length` within a single text.

    If `sieves` (keyed by length) is given, drop n-grams containing a shorter one that fails a sieve.
    """
    if length == 1:
        return np.arange(len(tokens)), np.full(len(tokens), ROOT_CONTEXT_KEY)
    *_, shorter_ngrams = iter_filtered_ngrams(tokens, length - 1, sieves or {})
    return _extend_ngrams(tokens, *shorter_ngrams)


def ngram_keys(contexts: np.ndarray, tokens: np.ndarray, length: int) -> np.ndarray:
    return tokens if length == 1 else combine_hashes(contexts, tokens)


def count_ngrams(
    texts: DataFrame,
    length: int,
    buckets: int,
    least_count: int,
    sieves: Broadcast | None = None,
) -> DataFrame:
    """Count the n-grams of `length` that occur at least `least_count` times.

    Returns `key`, `context`, `token` and `count`. `sieves` is only an optimisation: it maps shorter
    lengths to sieves of the n-grams that meet the same minimum count.
    """

    def extract_occurrences(chunk: pa.Array) -> tuple[np.ndarray, ...]:
        stream = token_stream(chunk).values
        ends, contexts = extract_ngrams(stream, length, sieves and sieves.value)
        tokens = stream[ends]
        return ngram_keys(contexts, tokens, length), contexts, tokens

    def count_batch(batch: pa.RecordBatch) -> dict:
        occurrences = (
            extract_occurrences(batch["text"][chunk]) for chunk in chunks(batch["text"])
        )
        keys, contexts, tokens = map(np.concatenate, zip(*occurrences))
        order, starts = _sort_and_group_keys(keys)
        first_idx = order[starts]
        counts = np.diff(starts, append=len(keys)).astype(np.int32)
        return _partition_by_hash(
            keys[first_idx],
            buckets,
            context=contexts[first_idx],
            token=tokens[first_idx],
            count=counts,
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        contexts = _unpack_column(partial_counts, "context")
        tokens = _unpack_column(partial_counts, "token")
        counts = _unpack_column(partial_counts, "count", np.int32)
        keys = ngram_keys(contexts, tokens, length)
        tables = []
        partition_ids = keys.astype(np.uint8) % _PARTS
        for partition_id in range(_PARTS):
            indices = np.flatnonzero(partition_ids == partition_id)
            order, starts = _sort_and_group_keys(keys[indices])
            order = indices[order]
            totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
            is_frequent = totals >= least_count
            first_idx = order[starts[is_frequent]]
            columns = [
                keys[first_idx],
                contexts[first_idx],
                tokens[first_idx],
                totals[is_frequent],
            ]
            tables.append(pa.table(columns, ["key", "context", "token", "count"]))
        return pa.concat_tables(tables)

    schema = "bucket long, context binary, token binary, count binary"
    partial_counts = map_chunks(texts, count_batch, schema, _PIECE_BYTES).groupBy(
        "bucket"
    )
    return partial_counts.applyInArrow(
        merge_counts, "key long, context long, token long, count long"
    )


def sum_ngram_weights(
    texts: DataFrame,
    extract_keys: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    weights: DataFrame,
    buckets: int,
) -> DataFrame:
    """Join the n-grams of texts (`serial`, `text`) with `weights` and sum the weights by `serial`.

    `extract_keys` returns the positions and keys to look up for a token stream. `weights` has a
    `key`, which need not be unique, and double columns. Texts without a match produce no row.
    """
    weight_cols = weights.drop("key").columns

    def build_queries(batch: pa.RecordBatch) -> dict:
        chunk_queries = []
        for chunk in chunks(batch["text"]):
            stream = token_stream(batch["text"][chunk])
            positions, keys = extract_keys(stream.values)
            chunk_queries.append(
                (keys, batch["serial"][chunk].to_numpy()[stream.rows[positions]])
            )
        keys, serials = map(np.concatenate, zip(*chunk_queries))
        return _partition_by_hash(keys, buckets, key=keys, serial=serials)

    def join_weights(queries: pa.Table, lookup: pa.Table) -> pa.Table:
        keys, values = _sum_by_key(
            lookup["key"].to_numpy(), {n: lookup[n].to_numpy() for n in weight_cols}
        )
        index, tables = pd.Index(keys), []
        query_keys = _unpack_column(queries, "key")
        query_serials = _unpack_column(queries, "serial")
        for start in range(0, max(len(query_keys), 1), _LOOKUP_KEYS):
            matches = index.get_indexer(query_keys[start : start + _LOOKUP_KEYS])
            hits = np.flatnonzero(matches >= 0)
            matched_weights = {
                name: column[matches[hits]] for name, column in values.items()
            }
            serials, sums = _sum_by_key(query_serials[start + hits], matched_weights)
            tables.append(
                pa.table(_partition_by_hash(serials, buckets, serial=serials, **sums))
            )
        return pa.concat_tables(tables)

    def merge_sums(partial_sums: pa.Table) -> pa.Table:
        columns = {
            name: _unpack_column(partial_sums, name, np.float64) for name in weight_cols
        }
        serials, sums = _sum_by_key(_unpack_column(partial_sums, "serial"), columns)
        return pa.table({"serial": serials, **sums})

    def format_fields(kind: str) -> str:
        return ", ".join(f"{name} {kind}" for name in weight_cols)

    queries = map_chunks(
        texts, build_queries, "bucket long, key binary, serial binary", _PIECE_BYTES
    )
    bucket_id = F.shiftright(F.shiftrightunsigned("key", 32) * buckets, 32)
    cogrouped = queries.groupBy("bucket").cogroup(
        weights.withColumn("bucket", bucket_id).groupBy("bucket")
    )
    partial_sums = cogrouped.applyInArrow(
        join_weights, f"bucket long, serial binary, {format_fields('binary')}"
    )
    return partial_sums.groupBy("bucket").applyInArrow(
        merge_sums, f"serial long, {format_fields('double')}"
    )


def _extend_ngrams(
    tokens: np.ndarray, ends: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Combine adjacent n-grams of a text into (n+1)-grams and return their ends and context keys."""
    prefix_idx = np.flatnonzero((np.diff(ends) == 1) & (tokens[ends[1:]] != START))
    return ends[1:][prefix_idx], keys[prefix_idx]


def _partition_by_hash(hashes: np.ndarray, buckets: int, **columns: np.ndarray) -> dict:
    """Pack the columns into one row per `bucket`. Buckets split the hash range evenly."""
    bucket_ids = ((hashes.view(np.uint64) >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = _run_starts(bucket_ids[order])
    offsets = np.append(starts, len(hashes))
    packed = {
        name: _pack_values(values[order], offsets) for name, values in columns.items()
    }
    return {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each distinct key's start offset in that order.

    Sorting values is several times faster than `argsort`, so each key's index is packed into its
    low bits. Only keys with equal high bits can end up unsorted, which a merge sort fixes cheaply.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order[permutation]
        sorted_keys = sorted_keys[permutation]
    return order, _run_starts(sorted_keys)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _sum_by_key(
    keys: np.ndarray, columns: dict[str, np.ndarray]
) -> tuple[np.ndarray, dict]:
    group_ids, unique_keys = pd.factorize(keys)
    sums = {
        name: np.bincount(group_ids, values).astype(float)
        for name, values in columns.items()
    }
    return unique_keys, sums


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive offsets into one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_column(rows: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    """Unpack a binary column into a flat array. Zero-copy if the column has a single chunk."""
    arrays = []
    for chunk in filter(len, rows[name].cast(pa.large_binary()).chunks):
        _, offsets, data = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        arrays.append(np.frombuffer(data[start:end], kind))
    return (
        arrays[0] if len(arrays) == 1 else np.concatenate([np.empty(0, kind), *arrays])
    )
