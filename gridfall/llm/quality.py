"""Classify document quality with an additive model over language-agnostic text features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridfall.llm.additive_model import PAIRS, AdditiveModel
from gridfall.llm.corpus import labelled_sample, map_chunks, select_texts
from gridfall.llm.words import Lists, Words, combine_hashes, runs, split_words

MAX_TRAINING_ROWS = 100_000

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+=@^_~`\\/",
    "markup_share": b"|<>[]{}",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_word_pair_share",
    "mean_line_length",
    "distinct_line_share",
    "finished_line_share",
)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary quality classifier. The learnt lookup tables in `model.terms` use `FEATURES` indices."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
        pairs: int = PAIRS,
    ) -> "QualityClassifier":
        """Train on at most `max_rows` documents with the 0/1 targets in `labels` (`doc_id`, `label`).

        Features, not texts, are collected to the driver. Null labels are ignored and rows are
        deduplicated. If there are no labelled documents, every score is 0.5.
        """

        def extract_features(batch: pa.RecordBatch) -> dict:
            return {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                **features(batch["text"]),
            }

        schema = ", ".join(
            ["doc_id long, label int", *(f"{name} double" for name in FEATURES)]
        )
        features_df = map_chunks(
            labelled_sample(documents, labels, label, max_rows),
            extract_features,
            schema,
        )
        sample = features_df.distinct().limit(max_rows).toArrow()
        sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
        return cls(
            AdditiveModel.fit(
                _feature_matrix(sample), sample["label"].to_numpy(), pairs
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of label 1.

        The score depends only on the full `text`, so identical texts get identical scores. Null
        text is treated as empty. Rows with null or duplicate ids are preserved, extra columns are
        ignored, and empty input returns no rows.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            scores = self.model.probabilities(_feature_matrix(features(batch["text"])))
            return {"doc_id": batch["doc_id"], "score": scores}

        return map_chunks(
            select_texts(documents), score_batch, "doc_id long, score double"
        )


def features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `FEATURES` for each text. Lengths are in bytes, and 0/0 ratios are set to 0."""
    words = split_words(texts)
    return _byte_features(words) | _word_features(words) | _line_features(words)


def _byte_features(words: Words) -> dict[str, np.ndarray]:
    texts = Lists(np.frombuffer(words.data, np.uint8), words.bounds)
    counts = np.array([np.bincount(text[:-1], minlength=256) for text in texts.parts()])
    text_lengths = texts.sizes - 1
    freqs = _safe_ratio(counts, text_lengths[:, None])
    class_ratios = {
        name: _safe_ratio(counts[:, list(class_bytes)].sum(axis=1), text_lengths)
        for name, class_bytes in _BYTE_CLASSES.items()
    }
    return class_ratios | {
        "byte_entropy": -(freqs * np.log2(freqs + (counts == 0))).sum(axis=1)
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    row_indices = hashes.rows
    word_counts = hashes.sizes
    word_lengths = words.ends - words.starts
    distinct_words, term_freqs = hashes.tallied()
    max_term_freqs = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_term_freqs, distinct_words.rows, term_freqs)
    next_hashes = np.where(
        np.diff(row_indices, append=-1) == 0, np.roll(hashes.values, -1), 0
    )
    bigrams = Lists(combine_hashes(hashes.values, next_hashes), hashes.offsets)
    return {
        "words": word_counts.astype(float),
        "mean_word_length": _mean(word_lengths, row_indices, word_counts),
        "short_word_share": _mean(word_lengths <= 3, row_indices, word_counts),
        "long_word_share": _mean(word_lengths >= 15, row_indices, word_counts),
        "distinct_word_share": _safe_ratio(distinct_words.sizes, word_counts),
        "top_word_share": _safe_ratio(max_term_freqs, word_counts),
        "distinct_word_pair_share": _safe_ratio(bigrams.distinct().sizes, word_counts),
    }


def _line_features(words: Words) -> dict[str, np.ndarray]:
    byte_values = np.frombuffer(words.data, np.uint8)
    lines = Words(
        words.data, words.bounds, *runs((byte_values != 10) & (byte_values != 13))
    )
    hashes = lines.hashes()
    has_terminal_punctuation = np.isin(byte_values[lines.ends - 1], list(b".?!\"'"))
    return {
        "mean_line_length": _mean(lines.ends - lines.starts, hashes.rows, hashes.sizes),
        "distinct_line_share": _safe_ratio(hashes.distinct().sizes, hashes.sizes),
        "finished_line_share": _mean(
            has_terminal_punctuation, hashes.rows, hashes.sizes
        ),
    }


def _safe_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _mean(
    values: np.ndarray, row_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return _safe_ratio(np.bincount(row_indices, values, len(counts)), counts)


def _feature_matrix(columns: dict[str, np.ndarray] | pa.Table) -> np.ndarray:
    return np.array([np.asarray(columns[name], float) for name in FEATURES]).T
