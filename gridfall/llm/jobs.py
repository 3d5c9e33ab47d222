"""Jobs that run the corpus operators with default settings on the full tables in a data directory.

Models exclude one fold of the documents from training, so their results show how they perform on
unseen text. The `held_out` column marks that fold.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm import toxicity
from gridfall.llm.boilerplate import drop_boilerplate
from gridfall.llm.corpus import in_fold, read_corpus_table
from gridfall.llm.decontamination import ContaminationDetector
from gridfall.llm.jaccard import JaccardJoin
from gridfall.llm.language_model import LanguageModel
from gridfall.llm.packing import pack_separating_near_duplicates
from gridfall.llm.personal_data import PersonalDataTagger
from gridfall.llm.personal_patterns import PATTERN_KINDS
from gridfall.llm.quality import QualityClassifier
from gridfall.llm.secret_scan import BASE_RULES, find_secrets
from gridfall.llm.spans import listed, filter_spans_by_kind

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component."""
    return JaccardJoin(_documents(spark, data_dir)).components()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each document chunk."""
    return pack_separating_near_duplicates(_documents(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    return drop_boilerplate(
        _documents(spark, data_dir).select("doc_id", "source", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    documents = _documents(spark, data_dir)
    is_held_out = in_fold(2, 7)
    model = LanguageModel.fit(documents.where(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return ContaminationDetector(_documents(spark, data_dir), benchmark).report()


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the pattern matches."""
    documents = _documents(spark, data_dir)
    findings = PersonalDataTagger.fit_by_planting(documents).find(documents)
    return _summarise_spans(findings, F.col("pattern_spans"), PATTERN_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    documents = _documents(spark, data_dir)
    model = QualityClassifier.fit(documents, _read_training_labels(spark, data_dir))
    return _select_predictions(model.score(documents), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences as start:end offsets."""
    scores = toxicity_model(spark, data_dir).score(_documents(spark, data_dir))
    offsets = F.transform(
        "sentences", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return _select_predictions(
        scores, toxicity.THRESHOLD, F.array_join(offsets, ",").alias("sentences")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of the base rule matches."""
    kinds = tuple(rule.kind for rule in BASE_RULES)
    findings = find_secrets(_documents(spark, data_dir))
    return _summarise_spans(findings, filter_spans_by_kind("spans", *kinds), kinds)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = _read_training_labels(spark, data_dir)
    return toxicity.ToxicityModel.fit(_documents(spark, data_dir), labels)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())


def _select_predictions(
    scores: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def _summarise_spans(
    findings: DataFrame, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    counts = (
        F.array_size(filter_spans_by_kind(base_spans, kind))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in kinds
    )
    checksum = F.sha2(listed(base_spans), 256).alias("base_sha256")
    return findings.select("doc_id", *counts, checksum, listed("spans").alias("spans"))
