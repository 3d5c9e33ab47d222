"""Tests for the quality and toxicity classifiers. The toxic terms are made-up nonsense words."""

import random
import zlib

import numpy as np
import pytest

from gridfall.llm import jobs
from gridfall.llm.additive_model import AdditiveModel
from gridfall.llm.corpus import bounded_sample, read_corpus_table
from gridfall.llm.noisy_or import NoisyOr
from gridfall.llm.quality import QualityClassifier
from gridfall.llm.toxicity import ToxicityModel
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, sort_rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Build documents and labels: every fifth has a toxic sentence, every fourth is menu-like."""
    rng, rows = random.Random(11), []
    for i in range(600):
        toxic_sentence = (
            f" Kalo grubnik{rng.choice(('', 's', 'en', 'ette'))} mita. " * (i % 5 == 0)
        )
        text = f"{generate_text(rng, 5)}{toxic_sentence or ' '}{generate_text(rng, 5)}"
        rows.append((i, text.replace(" ", " | ") if i % 4 == 0 else text))
    labels = [(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(500)]
    labels += [labels[0], (None, 1, 1), (500, None, None), (501, 7, 7), (9999, 1, 1)]
    return documents(spark, rows + rows[:3]), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(2).uniform(-1, 1, (6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    assert (
        held_out_accuracy(AdditiveModel.fit(features[:4000], labels[:4000], pairs=0))
        < 0.6
    )
    model = AdditiveModel.fit(features[:4000], labels[:4000], pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert held_out_accuracy(model) > 0.95


def test_sample_is_bounded_and_deterministic(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = bounded_sample(ids_df, 50).collect()
    assert (
        len(sample) == 50
        and sample == bounded_sample(ids_df.repartition(7), 50).collect()
    )


def test_quality_classifier_generalizes_to_unseen_documents(labelled):
    scores = QualityClassifier.fit(*labelled, max_rows=300).score(labelled[0]).collect()
    assert all((row.score > 0.5) == (row.doc_id % 4 > 0) for row in scores)


def test_toxicity_model_generalizes_and_locates_toxic_sentence(spark, labelled):
    model = ToxicityModel.fit(*labelled)
    assert all(
        (row.score > 0.5) == (row.doc_id % 5 == 0)
        for row in model.score(labelled[0]).collect()
    )

    long_text = generate_text(random.Random(12), 20_000)
    toxic_sentence = "Söré GRUBNIKOV 3.5 ta!"
    docs_df = documents(
        spark, [(1, f"{long_text} {toxic_sentence} Kalo."), (2, long_text)]
    )
    toxic, non_toxic = model.score(docs_df).sort("doc_id").collect()
    assert toxic.score > 0.5 > non_toxic.score and non_toxic.sentences == []
    assert [span[:2] for span in toxic.sentences] == [
        (len(long_text) + 1, len(long_text) + 1 + len(toxic_sentence))
    ]
    clean_df = model.clean_documents(docs_df)
    assert clean_df.columns == docs_df.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [2]


def test_toxicity_model_stays_accurate_with_low_max_occurrences(labelled, monkeypatch):
    captured_bags, original_fit = [], NoisyOr.fit
    monkeypatch.setattr(
        NoisyOr,
        "fit",
        lambda bags, *args, **kwargs: captured_bags.append(bags)
        or original_fit(bags, *args, **kwargs),
    )
    scores = (
        ToxicityModel.fit(*labelled, max_occurrences=400).score(labelled[0]).collect()
    )
    assert 300 < len(captured_bags[0].cues) <= 400
    assert (
        np.mean([(row.score > 0.5) == (row.doc_id % 5 == 0) for row in scores]) > 0.95
    )


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityModel])
def test_handles_edge_case_rows(spark, labelled, kind):
    docs_df = documents(spark, make_edge_case_rows())
    empty_df = documents(spark, [])
    labels_df = labelled[1]
    single_class_df = labels_df.where("quality = 1 AND toxic = 1")
    for training_data in (
        (docs_df, labels_df),
        (empty_df, labels_df),
        (docs_df, labels_df.limit(0)),
        (docs_df, single_class_df),
    ):
        model = kind.fit(*training_data)
        scores = model.score(docs_df).collect()
        assert sort_rows([row.doc_id] for row in scores) == sort_rows(
            row[:1] for row in make_edge_case_rows()
        )
        assert all(0 <= row.score <= 1 for row in scores)
        assert all(
            len({row.score for row in scores if row.doc_id in ids}) == 1
            for ids in ({1, 2}, {7})
        )
    assert model.score(empty_df).collect() == []


@pytest.mark.parametrize(
    "job, label, bar",
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
)
def test_jobs_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample_dir, tmp_path, job, label, bar
):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    ground_truth = dict(labels_df.select("doc_id", label).collect())
    rows = job(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= bar) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in ground_truth]
    assert (
        np.mean([row.predicted == ground_truth[row.doc_id] for row in held_out_rows])
        > 0.94
    )

    flipped_label_expr = (
        f"if(crc32(string(doc_id)) % 5 = 0, 1 - {label}, {label}) AS {label}"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(job(spark, str(tmp_path)).collect()) == sort_rows(rows)
