"""Detect personal data (PII) with regex patterns and a skip-chain conditional random field (CRF).

The patterns detect PII with a fixed format. The CRF adds PII that can only be identified from
context: names, local phone numbers, mistyped card numbers, and distant repeats of any of them.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.llm.corpus import bounded_sample, map_chunks, select_texts, sanitize_text
from gridfall.llm.mentions import KINDS, LABEL_COUNT, Mentions
from gridfall.llm.personal_patterns import pattern_spans
from gridfall.llm.planting import inject_synthetic_pii
from gridfall.llm.skip_chain import RandomField
from gridfall.llm.spans import SPANS_SCHEMA, Span

MAX_TRAINING_ROWS = 400
MAX_TRAINING_BYTES = 4000
MIN_CONFIDENCE = 0.7


@dataclass(frozen=True)
class PersonalDataTagger:
    """A PII tagger. Both fit methods collect at most `max_rows` full texts of up to `max_bytes` each."""

    field: RandomField

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> "PersonalDataTagger":
        """Train on hand-labelled examples: `doc_id`, `text` and `spans` with kinds from `KINDS`."""
        rows = _collect_sample(
            examples.select("doc_id", "text", "spans"), max_rows, max_bytes
        )
        return cls._learn([(row.text, row.spans or ()) for row in rows])

    @classmethod
    def fit_by_planting(
        cls,
        documents: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> "PersonalDataTagger":
        """Train without labels by injecting synthetic PII into a sample of the documents."""
        texts = [
            row.text
            for row in _collect_sample(select_texts(documents), max_rows, max_bytes)
        ]
        base_texts = islice(cycle(texts or [""]), max_rows)
        return cls._learn(
            [inject_synthetic_pii(text, seed) for seed, text in enumerate(base_texts)]
        )

    def find(
        self, documents: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Return `doc_id`, `pattern_spans` and all detected `spans` for each row's full `text`.

        Both span lists are sorted by kind, in `KINDS` order, and then by start. The CRF adds tokens
        whose label reaches `min_confidence`, unless they overlap a pattern match. Null and empty
        texts have no spans. Rows with null or duplicate ids are preserved, extra columns are
        ignored, and empty input returns no rows. No shuffle is required.
        """

        def detect_spans(chunk: pa.RecordBatch) -> dict:
            texts = chunk["text"].to_pylist()
            pattern_matches = [pattern_spans(text) for text in texts]
            spans = list(
                map(_merge_spans, pattern_matches, self.tag(texts, min_confidence))
            )
            return {
                "doc_id": chunk["doc_id"],
                "pattern_spans": pattern_matches,
                "spans": spans,
            }

        schema = f"doc_id long, pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
        return map_chunks(select_texts(documents), detect_spans, schema)

    def tag(
        self, texts: Sequence[str], min_confidence: float = MIN_CONFIDENCE
    ) -> list[list[Span]]:
        """Return the spans that the CRF predicts for each text."""
        mentions = Mentions(texts)
        marginals = self.field.marginals(mentions.graph())
        is_confident = marginals.max(axis=0) >= min_confidence
        return mentions.spans(np.where(is_confident, marginals.argmax(axis=0), 0))

    @classmethod
    def _learn(cls, examples: list[tuple[str, Sequence[Span]]]) -> "PersonalDataTagger":
        mentions = Mentions([text for text, _ in examples])
        labels = mentions.labels([spans for _, spans in examples])
        return cls(RandomField.fit(mentions.graph(), labels, LABEL_COUNT))


def _collect_sample(df: DataFrame, max_rows: int, max_bytes: int) -> list:
    short_texts = df.withColumn("text", sanitize_text()).where(
        F.octet_length("text") <= max_bytes
    )
    return bounded_sample(short_texts, max_rows).collect()


def _merge_spans(certain: list[Span], inferred: list[Span]) -> list[Span]:
    intervals = sorted((span.start, span.end) for span in certain)
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    non_overlapping = [
        span
        for span in inferred
        if max_ends[bisect_left(intervals, (span.end,))] <= span.start
    ]
    return sorted(
        [*certain, *non_overlapping],
        key=lambda span: (KINDS.index(span.kind), span.start),
    )
