import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridfall.llm import gram_tables
from gridfall.llm.corpus import BUCKET_TEXT_BYTES, chunks, map_chunks


def test_ngrams_are_shuffled_as_binary_without_data_loss(spark, monkeypatch):
    shuffled_types = set()

    def spy_map_chunks(*args):
        df = map_chunks(*args)
        shuffled_types.update(dtype for _, dtype in df.drop("bucket").dtypes)
        return df

    def extract_bigram_keys(tokens):
        ends, contexts = gram_tables.extract_ngrams(tokens, 2)
        return ends, gram_tables.ngram_keys(contexts, tokens[ends], 2)

    monkeypatch.setattr(gram_tables, "map_chunks", spy_map_chunks)
    rows = [(1, "a b a b"), (-2, "a b"), (3, "")]
    texts_df = spark.createDataFrame(rows, "serial long, text string")
    counts_df = gram_tables.count_ngrams(texts_df, 2, buckets=300, least_count=2)
    assert sorted(row["count"] for row in counts_df.collect()) == [2, 2, 3]
    sums_df = gram_tables.sum_ngram_weights(
        texts_df,
        extract_bigram_keys,
        counts_df.selectExpr("key", "count / 2 AS half"),
        300,
    )
    assert dict(sums_df.collect()) == {1: 5.0, -2: 3.5}
    assert shuffled_types == {"binary"}


@pytest.mark.parametrize("size", [0, 1, 1024])
def test_keys_differing_only_in_low_bits_are_grouped_separately(size):
    rng = np.random.default_rng(1)
    keys = rng.integers(-2, 2, size) << 62 | rng.integers(0, 9, size)
    sort_order, group_starts = gram_tables._sort_and_group_keys(keys)
    key_counts = zip(keys[sort_order[group_starts]], np.diff(group_starts, append=size))
    assert list(key_counts) == sorted(Counter(keys).items())


def test_counting_large_batch_uses_bounded_memory(spark, monkeypatch):
    numbers = np.random.default_rng(2).integers(
        10_000, 99_999, (BUCKET_TEXT_BYTES // 6000, 1000)
    )
    batch = pa.record_batch(
        {"text": [" ".join(map(str, row)) for row in numbers.tolist()]}
    )
    metrics = {}

    def profile_map_chunks(df, count_fn, schema, chunk_size):
        tracemalloc.start()
        counts = (
            count_fn(batch[chunk])["count"]
            for chunk in chunks(batch["text"], chunk_size)
        )
        count_arrays = (
            np.frombuffer(cell.as_buffer(), np.int32)
            for column in counts
            for cell in column
        )
        metrics["grams"] = sum(int(array.sum()) for array in count_arrays)
        metrics["peak"] = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return map_chunks(df, count_fn, schema, chunk_size)

    monkeypatch.setattr(gram_tables, "map_chunks", profile_map_chunks)
    gram_tables.count_ngrams(
        spark.createDataFrame([], "text string"), 4, buckets=8, least_count=3
    )
    assert metrics["grams"] == len(numbers) * 999
    assert metrics["peak"] < 6 * BUCKET_TEXT_BYTES


def test_chunked_bucket_lookup_preserves_all_keys(spark):
    chunk_size = gram_tables._LOOKUP_KEYS
    rows = [(1, "a " * (chunk_size + 5)), (2, "b " * chunk_size), (3, "a b")]
    texts_df = spark.createDataFrame(rows, "serial long, text string")
    unit_weights_df = gram_tables.count_ngrams(
        texts_df, 1, buckets=1, least_count=4
    ).selectExpr("key", "1D AS n")
    sums_df = gram_tables.sum_ngram_weights(
        texts_df, lambda keys: (np.arange(len(keys)), keys), unit_weights_df, 1
    )
    assert dict(sums_df.collect()) == {1: chunk_size + 5, 2: chunk_size, 3: 2}
