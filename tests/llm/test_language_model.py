import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from gridfall.llm import jobs
from gridfall.llm.corpus import read_corpus_table
from gridfall.llm.language_model import (
    MAX_CONTEXT,
    MIN_COUNT,
    MIN_DIVERGENCE,
    LanguageModel,
)
from gridfall.llm.suffix_tree import DISCOUNT, END, PRIOR, START, token_stream
from tests.llm.corpora import documents, make_edge_case_rows, reference_words


class ReferenceModel:
    """Pure-Python reference implementation of LanguageModel using word tuples and recursion."""

    def __init__(self, texts):
        self.counts = Counter(
            stream[i : i + length]
            for stream in map(self.stream, texts)
            for length in range(1, MAX_CONTEXT + 2)
            for i in range(len(stream) - length + 1)
        )
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        ]
        self.tokens = sum(unigram_counts)
        self.divisor = sum(unigram_counts) + len(unigram_counts) + 1
        self.listed = defaultdict(list)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= MIN_COUNT:
                self.listed[ngram[:-1]].append(ngram[-1])
        self.backoff = cache(self.backoff)
        divergent_contexts = [
            context for context in list(self.listed) if self.diverges(context)
        ]
        self.retained = {
            context[i:] for context in divergent_contexts for i in range(len(context))
        }

    @staticmethod
    def stream(text):
        return (START, *reference_words(text), END)

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / self.divisor
        parent_prob = self.probability(context[1:], token)
        count = self.counts[*context, token]
        if count >= MIN_COUNT:
            return (count - DISCOUNT + PRIOR * parent_prob) / (
                self.counts[context] + PRIOR
            )
        return parent_prob * self.backoff(context)

    def left_over(self, context, query_context):
        return 1 - sum(
            self.probability(query_context, token) for token in self.listed[context]
        )

    def backoff(self, context):
        return self.left_over(context, context) / self.left_over(context, context[1:])

    def diverges(self, context):
        prob_pairs = [
            (self.probability(context, token), self.probability(context[1:], token))
            for token in self.listed[context]
        ]
        residual_mass = self.left_over(context, context), self.left_over(
            context, context[1:]
        )
        divergence = sum(p * math.log(p / q) for p, q in [*prob_pairs, residual_mass])
        return self.counts[context] * divergence > MIN_DIVERGENCE * len(prob_pairs)

    def score(self, text):
        """Return (n_tokens, n_known, base_score, score) for the text."""
        stream, score = self.stream(text), 0
        for i in range(1, len(stream)):
            context = stream[max(0, i - MAX_CONTEXT) : i]
            while context and context not in self.retained:
                context = context[1:]
            score += math.log10(self.probability(context, stream[i]))
        base_score = sum(
            math.log10(self.probability((), token)) for token in stream[1:]
        )
        return (
            len(stream) - 1,
            sum((token,) in self.counts for token in stream[1:]),
            base_score,
            score,
        )


def assert_scores(result_df, rows, reference):
    actual_rows = result_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    expected_rows = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    sorted_rows = (
        sorted(side, key=lambda row: repr(tuple(row[:3])))
        for side in (actual_rows, expected_rows)
    )
    for actual, expected in zip(*sorted_rows, strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def make_context_dependent_rows():
    """Generate rows where the word following "of the" depends on the word preceding it."""
    rng = random.Random(5)
    phrases = ("king of the hill", "end of the road", "a", "b", "c")
    return [(i, " ".join([*rng.choices(phrases, k=12), f"rare{i}"])) for i in range(80)]


def test_retains_long_contexts_only_when_informative(spark):
    rows = make_context_dependent_rows()
    model = LanguageModel.fit(documents(spark, rows))
    reference = ReferenceModel([text for _, text in rows])
    assert ("king", "of", "the") in reference.retained and (
        "a",
        "b",
        "c",
    ) not in reference.retained
    assert sum(level.retained.sum() for level in model.tree.levels) == len(
        reference.retained
    )

    eval_rows = [
        (1, "king of the hill"),
        (2, "king of the road"),
        (3, "unseen rare3 a"),
        (4, None),
    ]
    assert_scores(model.score(documents(spark, eval_rows)), eval_rows, reference)
    assert reference.score(eval_rows[0][1])[3] > reference.score(eval_rows[1][1])[3] + 1

    counts = {**dict(model.vocabulary.collect()), 12345: 0}
    for history in ("", "a", "king of the", "rare1 of the"):
        context_tokens = token_stream(pa.array([history])).values[:-1]
        lifts = [
            model.tree.lifts(model.tree.grams.ids(np.append(context_tokens, key)))[-1]
            for key in counts
        ]
        total = sum(
            (count + 1) * 10**lift for count, lift in zip(counts.values(), lifts)
        )
        assert total / reference.divisor == pytest.approx(1)


@pytest.mark.parametrize("hot_share", [0.01, 1.0])
def test_learns_phrase_regardless_of_relative_frequency(spark, hot_share):
    rows = [
        *make_context_dependent_rows(),
        *[(None, "once in a blue moon")] * MIN_COUNT,
        (80, None),
    ]
    reference = ReferenceModel([text for _, text in rows])
    assert (
        hot_share * reference.tokens > MIN_COUNT and ("in", "a") in reference.retained
    )
    model = LanguageModel.fit(documents(spark, rows), MAX_CONTEXT, hot_share)
    eval_rows = [*rows, (81, "once in a hill"), (82, "unseen blue moon")]
    assert_scores(model.score(documents(spark, eval_rows)), eval_rows, reference)


def test_saturated_bloom_filters_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr("gridfall.llm.sieve.MAX_WORDS", 1)
    rows = make_context_dependent_rows()
    docs_df = documents(spark, rows)
    model = LanguageModel.fit(docs_df, hot_share=1.0)
    assert [len(bloom_filter.words) for bloom_filter in model.sieves.values()] == [1, 1]
    assert_scores(
        model.score(docs_df), rows, ReferenceModel([text for _, text in rows])
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = make_edge_case_rows()
    empty_df = documents(spark, [])
    docs_df = documents(spark, rows)
    model = LanguageModel.fit(docs_df)
    assert_scores(
        model.score(docs_df), rows, ReferenceModel([text for _, text in rows])
    )
    assert model.score(empty_df).collect() == []
    assert_scores(LanguageModel.fit(empty_df).score(docs_df), rows, ReferenceModel([]))


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    result_df = jobs.language_model_scores(spark, sample_dir)
    assert_scores(result_df, rows, reference)
    held_out_rows = result_df.where("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert {row.train_tokens for row in held_out_rows} == {reference.tokens}
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.85 * len(
        held_out_rows
    )
