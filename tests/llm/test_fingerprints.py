import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridfall.llm import fingerprints
from gridfall.llm.fingerprints import fingerprint, fingerprint_documents
from gridfall.llm.words import shingle_sets, split_words
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_shingles,
    reference_words,
    sort_rows,
    words,
)

TEXTS = st.lists(
    st.lists(
        st.sampled_from(
            ["a", "A", "é", "É", "\0", " ", "\n", "\x1c", "b" * 8, "c" * 47]
        )
    ).map("".join),
    min_size=1,
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_words_and_shingles_match(texts):
    hashes = split_words(pa.array(texts)).hashes()
    assert hashes.sizes.tolist() == [len(reference_words(text)) for text in texts]
    hash_word_pairs = set(
        zip(
            hashes.values.tolist(),
            (word for text in texts for word in reference_words(text)),
        )
    )
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len({word for _, word in hash_word_pairs})
    )

    hashed_sets = [set(part) for part in shingle_sets(pa.array(texts), 2).parts()]
    reference_sets = [reference_shingles(text, 2) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("length, tolerance", [(60, 1e-12), (5000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(
    spark, length, tolerance
):
    rng = random.Random(1)
    base_words = words(rng, length)
    pairs = [
        (
            " ".join(base_words),
            " ".join(base_words[: length * tenths // 10] + words(rng, length // 4)),
        )
        for tenths in range(11)
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        "*", fingerprint("a").alias("x"), fingerprint("b").alias("y")
    )
    estimates_df = fingerprints_df.select(
        "a",
        "b",
        fingerprints.estimate_jaccard("x", "y"),
        fingerprints.estimate_containment("y", "x"),
        fingerprints.distinct_shingles("y"),
    )
    for text_a, text_b, jaccard, containment, distinct_count in estimates_df.collect():
        a = reference_shingles(text_a)
        b = reference_shingles(text_b)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
        assert containment == pytest.approx(len(a & b) / len(b), abs=tolerance)
        assert distinct_count == pytest.approx(len(b), rel=2 * tolerance)


def test_merged_fingerprints_of_overlapping_chunks_match_full_text(spark):
    tokens = words(random.Random(2), 3000)
    chunks = [
        (1, " ".join(tokens[start : start + 504])) for start in range(0, 3000, 500)
    ]
    rows = [*chunks, (2, " ".join(tokens)), (None, "")]
    merged_df = fingerprints.merge_fingerprints_by_key(
        fingerprint_documents(documents(spark, rows)), "doc_id"
    )
    fingerprint_by_id = dict(merged_df.collect())
    assert (
        fingerprint_by_id[1] == fingerprint_by_id[2]
        and len(fingerprint_by_id[1]) == fingerprints.SKETCH_SIZE
    )
    assert fingerprint_by_id[None] == []

    halves_df = spark.createDataFrame(
        [(" ".join(tokens[:1504]), " ".join(tokens[1500:]))], "a string, b string"
    )
    (merged_fingerprint,) = halves_df.select(
        fingerprints.merged(fingerprint("a"), fingerprint("b"))
    ).first()
    assert merged_fingerprint == fingerprint_by_id[2]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    result_df = fingerprint_documents(documents(spark, rows))
    sizes = result_df.select("doc_id", F.array_size("fingerprint")).collect()
    assert sort_rows(sizes) == sort_rows(
        (doc_id, min(128, len(reference_shingles(text)))) for doc_id, text in rows
    )
    self_similarity_df = result_df.select(
        fingerprints.estimate_jaccard("fingerprint", "fingerprint"),
        fingerprints.estimate_containment("fingerprint", "fingerprint"),
        F.length(fingerprints.fingerprint_to_hex("fingerprint"))
        == 16 * F.array_size("fingerprint"),
    )
    assert set(map(tuple, self_similarity_df.collect())) == {(1.0, 1.0, True)}
    assert fingerprint_documents(documents(spark, [])).collect() == []
