"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the `size` smallest hashes of a text's distinct shingles, in ascending order.
The smallest hashes of a union are among those of its inputs, so fingerprints can be merged without
the texts. All estimates are exact for texts with fewer than `size` shingles. Functions that take
fingerprints must be given the `size` used to build them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfall.llm.corpus import apply_text_udf
from gridfall.llm.words import SHINGLE_WORDS, shingle_sets

SKETCH_SIZE = 128
_HASH_RANGE = 2.0**63


def fingerprint(
    text: Column | str, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Fingerprint a full text of any length. Null texts and texts without words give an empty array.

    The result depends only on the text, so duplicate rows and equal texts get equal fingerprints.
    """

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        ranks = np.arange(len(sets.values)) - sets.offsets[sets.rows]
        return sets.where(ranks < size).to_arrow()

    return apply_text_udf(compute_bottom_k, "array<bigint>", text)


def fingerprint_documents(
    documents: DataFrame, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and the estimated `distinct_shingles` of each row's `text`.

    Produces one output row per input row, regardless of ids or extra columns, without a shuffle.
    """
    sketches = documents.select(
        "doc_id", fingerprint("text", size, width).alias("fingerprint")
    )
    return sketches.withColumn(
        "distinct_shingles", distinct_shingles("fingerprint", size)
    )


def merged(
    first: Column | str, second: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingle sets.

    Merging chunks of a text that overlap by `width - 1` words gives the full text's fingerprint,
    where `width` is the shingle width.
    """
    return F.slice(F.sort_array(F.array_union(first, second)), 1, size)


def merge_fingerprints_by_key(
    sketches: DataFrame, key: str, size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge rows into one `fingerprint` per value of `key`, including null.

    Each task emits only its `size` smallest hashes per key, so groups can be arbitrarily large.
    """
    hashes = sketches.select(
        F.col(key).alias("key"), F.explode_outer("fingerprint").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.distinct().withColumn("rank", rank).where(F.col("rank") <= size)
    return (
        bottom_k.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key, "fingerprint")
    )


def distinct_shingles(sketch: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count, with a relative standard error near 1 / sqrt(size)."""
    estimate = (size - 1) * _HASH_RANGE / (_sketch_threshold(sketch, size) + 1.0)
    return F.coalesce(estimate, F.array_size(sketch).cast("double"))


def estimate_jaccard(
    first: Column | str, second: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' shingles. Two empty texts give 1."""
    sample_size = F.array_size(_common_sample(first, second, size))
    intersection_size = F.array_size(F.array_intersect(first, second))
    return F.when(sample_size == 0, 1.0).otherwise(intersection_size / sample_size)


def estimate_containment(
    query: Column | str, target: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query` shingles that are also in `target`. An empty query gives 1.

    Returns null if `target` is so much larger that its sketch ends below the smallest `query` hash.
    """
    sample_size = F.array_size(
        F.array_intersect(query, _common_sample(query, target, size))
    )
    intersection_size = F.array_size(F.array_intersect(query, target))
    return F.when(F.array_size(query) == 0, 1.0).otherwise(
        F.try_divide(intersection_size, sample_size)
    )


def fingerprint_to_hex(sketch: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    hex_hashes = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def _sketch_threshold(sketch: Column | str, size: int) -> Column:
    """Return the hash up to which a sketch is complete, or null if the sketch is not full."""
    return F.get(sketch, size - 1)


def _common_sample(first: Column | str, second: Column | str, size: int) -> Column:
    """Return the sketches' union up to the lower threshold, where membership in both is known."""
    union = F.sort_array(F.array_union(first, second))
    threshold = F.least(_sketch_threshold(first, size), _sketch_threshold(second, size))
    sample_size = F.coalesce(
        F.array_position(union, threshold).cast("int"), F.array_size(union)
    )
    return F.slice(union, 1, sample_size)
