"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridfall.llm import jobs
from gridfall.llm.corpus import read_corpus_table
from gridfall.llm.personal_data import PersonalDataTagger
from gridfall.llm.personal_patterns import pattern_spans
from gridfall.llm.planting import inject_synthetic_pii
from gridfall.llm.skip_chain import Graph, RandomField
from gridfall.llm.spans import SPANS_SCHEMA, redact_spans
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, sort_rows

FILLER = " and then the plain words go on for quite a long while "


def reference_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(9)
    rows = [(i, generate_text(rng, 30)) for i in range(100)]
    return PersonalDataTagger.fit_by_planting(documents(spark, rows))


def get_tagged_values(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.tag([text])[0]]


@given(
    st.lists(
        st.sampled_from(
            [*"a_.@+- (0é", "1.", "255", "256", "a@b.c", "4111", "1111", "1.2.3"]
        )
    )
)
@settings(deadline=None, max_examples=1000)
def test_linear_time_patterns_match_reference(parts):
    assert pattern_spans("".join(parts)) == reference_spans("".join(parts))


@pytest.mark.parametrize("skips, tolerance", [([[], []], 1e-5), ([[0], [3]], 0.02)])
def test_marginals_are_exact_on_chain_and_approximate_on_loopy_graph(skips, tolerance):
    rng = np.random.default_rng(1)
    crf = RandomField(
        np.arange(4), rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)) / 2
    )
    graph = Graph(
        np.arange(4)[None], (np.array([[0, 1, 2], [1, 2, 3]]), np.array(skips, int))
    )
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_scores = (
            potential[*labels[edges]].sum()
            for potential, edges in zip(crf.potentials, graph.edges)
        )
        exact[labels, range(4)] += np.exp(
            crf.weights[labels, range(4)].sum() + sum(edge_scores)
        )
    assert crf.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_name_cue_propagates_to_distant_mentions_only_within_document(tagger):
    uncued_text = (
        f"where Quanix left{FILLER}and Blorfan stayed{FILLER}as did Blorfan too"
    )
    assert get_tagged_values(tagger, uncued_text) == []
    cued_text = f"we met Dr. Zörbel Quanix today{FILLER}"
    assert get_tagged_values(tagger, cued_text + uncued_text) == [
        ("name", "Zörbel Quanix"),
        ("name", "Quanix"),
    ]
    assert tagger.tag([cued_text, uncued_text])[1] == []


@pytest.mark.parametrize(
    "gaps", [[FILLER], [FILLER, " and then "]], ids=["far", "near"]
)
@pytest.mark.parametrize("before, after", [(0, 20), (10, 10), (0, 500)])
@pytest.mark.parametrize(
    "kind, lead, value",
    [("name", "we met Dr.", "Quanix"), ("phone", "phone", "5550104477")],
)
def test_single_cue_propagates_to_all_mentions(
    tagger, kind, lead, value, before, after, gaps
):
    def make_mentions(count):
        return "".join(value + gaps[i % len(gaps)] for i in range(count))

    text = f"so {make_mentions(before)}{FILLER}{lead} {value}{FILLER}{make_mentions(after)}"
    assert get_tagged_values(tagger, text) == [(kind, value)] * (before + 1 + after)
    assert tagger.tag([f"so {make_mentions(after)}", text]) == [[], *tagger.tag([text])]


def test_classifies_numbers_by_context(tagger):
    text = f"phone 5550104477 now{FILLER}or 5550104477 later{FILLER}for order 8830017265 of 2021"
    assert get_tagged_values(tagger, text) == [("phone", "5550104477")] * 2


def test_supervised_fit_generalises_to_held_out_examples(spark):
    rng = random.Random(10)
    examples = [
        (seed, *inject_synthetic_pii(generate_text(rng, 30), seed))
        for seed in range(500)
    ]
    train_df = spark.createDataFrame(
        examples[:400], f"doc_id long, text string, spans {SPANS_SCHEMA}"
    )
    predicted = PersonalDataTagger.fit(train_df).tag(
        [text for _, text, _ in examples[400:]]
    )
    predicted, expected = (
        {
            (doc_index, kind, offset)
            for doc_index, spans in enumerate(spans_by_doc)
            for kind, start, end in spans
            for offset in range(start, end)
        }
        for spans_by_doc in (predicted, [spans for _, _, spans in examples[400:]])
    )
    assert len(predicted & expected) > 0.9 * len(predicted) and len(
        predicted & expected
    ) > 0.8 * len(expected)


def test_handles_edge_cases_and_empty_input(spark, tagger):
    rows = [*make_edge_case_rows(), (10, "\U0001f600 a@b.example")]
    docs_df = documents(spark, rows)
    empty_df = documents(spark, [])
    for model in (tagger, PersonalDataTagger.fit_by_planting(empty_df)):
        actual = [
            (row.doc_id, list(map(tuple, row.pattern_spans)))
            for row in model.find(docs_df).collect()
        ]
        assert sort_rows(actual) == sort_rows(
            (i, [("email", 2, 13)] * (i == 10)) for i, _ in rows
        )
    assert tagger.find(empty_df).collect() == []
    assert tagger.tag(["", " "]) == [[], []]
    tagged_df = (
        tagger.find(docs_df)
        .join(docs_df.select("doc_id", "text"), "doc_id")
        .where("doc_id = 10")
    )
    assert (
        tagged_df.select(redact_spans("text", "spans")).first()[0]
        == "\U0001f600 <email>"
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.personal_data_findings(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        regex_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(regex_spans)
        assert set(regex_spans) <= set(row.spans.split(","))
    clean_rows = [row for row in rows if not re.search("[0-9@]", texts[row.doc_id])]
    assert sum(row.spans != "" for row in clean_rows) <= 0.005 * len(clean_rows)
