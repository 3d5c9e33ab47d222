import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridfall.llm import jobs
from gridfall.llm.corpus import read_corpus_table
from gridfall.llm.jaccard import JaccardJoin
from gridfall.llm.signature_tree import find_similar_pairs
from gridfall.llm.words import Lists
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_shingles,
    sort_rows,
    words,
)


def all_links(sets, threshold):
    return [
        (i, j, overlap)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def brute_force(rows, threshold=Fraction(3, 4)):
    """Compute (doc_id, n_shingles, component_id, n_links) for each row by comparing all pairs."""
    shingle_sets = [reference_shingles(text) for _, text in rows]
    components = [{idx} for idx in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j, _ in all_links(shingle_sets, threshold):
        link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    member_ids = [
        [rows[idx][0] for idx in component if rows[idx][0] is not None]
        for component in components
    ]
    return [
        (
            doc_id,
            len(shingle_sets[idx]),
            min(member_ids[idx], default=None),
            link_counts[idx],
        )
        for idx, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_rows():
    """Build large duplicate clusters, a transitive chain, a shared passage and borderline pairs."""
    rng = random.Random(3)
    base_words = words(rng, 90)
    shared_passage = words(rng, 60)
    chain_words = words(rng, 400)
    texts = [base_words] * 30
    for _ in range(120):
        texts.append(list(base_words))
        for _ in range(rng.randint(1, 4)):
            texts[-1][rng.randrange(90)] = rng.choice("abc")
    texts += [chain_words[start : start + 80] for start in range(0, 320, 8)]
    texts += [shared_passage + words(rng, rng.randint(5, 40)) for _ in range(40)]
    for num_extra in (10, 11):
        borderline_words = words(rng, 34 + num_extra)
        texts += [borderline_words[:34], borderline_words]
    texts += [words(rng, rng.randint(1, 60)) for _ in range(40)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.booleans(),
)
@settings(deadline=None)
def test_find_similar_pairs_matches_brute_force(sets, threshold, two_sided):
    is_left = np.arange(len(sets)) % 3 == 1 if two_sided else None
    link_batches = find_similar_pairs(
        Lists.of_parts([np.array(sorted(s)) for s in sets]), threshold, is_left
    )
    pairs = [
        (min(i, j), max(i, j), n) for links in link_batches for i, j, n in zip(*links)
    ]
    expected = [
        (i, j, n)
        for i, j, n in all_links(sets, threshold)
        if is_left is None or is_left[i] != is_left[j]
    ]
    assert sorted(pairs) == expected


@pytest.mark.parametrize("threshold, slice_weight", [(0.75, 3000), (0.5, 1 << 18)])
def test_components_and_link_counts_are_exact(spark, threshold, slice_weight):
    rows = make_near_duplicate_rows()
    join = JaccardJoin(documents(spark, rows), threshold, slice_weight=slice_weight)
    expected = brute_force(rows, Fraction(threshold))
    assert sort_rows(join.components().collect()) == sort_rows(
        row[:3] for row in expected
    )
    assert sort_rows(join.link_counts().collect()) == sort_rows(expected)

    class_ids = {row.class_id for row in join.membership().collect()}
    links = all_links(
        [reference_shingles(text) for _, text in rows], Fraction(threshold)
    )
    pairs = join.pairs().select("first_id", "second_id").collect()
    assert sort_rows(pairs) == sort_rows(
        (i, j) for i, j, _ in links if {i, j} <= class_ids
    )


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    join = JaccardJoin(docs_df)
    assert sort_rows(join.link_counts().collect()) == sort_rows(
        brute_force(make_edge_case_rows())
    )
    deduplicated_df = join.one_per_component()
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [1, 2, 3, 4, 6, 7, 8, 8, 9, None, -(2**62), 2**62]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in expected_ids
    )


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.one_per_component().collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = jobs.near_duplicate_components(spark, sample_dir)
    assert sort_rows(result_df.collect()) == sort_rows(
        row[:3] for row in brute_force(rows)
    )
