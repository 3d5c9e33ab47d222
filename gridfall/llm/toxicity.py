"""Toxicity scoring: sentence scores learned from document-level labels, combined with noisy-OR.

A sentence ends at a line feed or at `.`, `!` or `?` followed by whitespace. Its features (cues) are
hashes of its ASCII-lowercased words and their prefixes, so inflected forms of a word also match.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.llm.corpus import (
    BUCKET_TEXT_BYTES,
    chunks,
    labelled_sample,
    map_chunks,
    apply_text_udf,
    select_texts,
)
from gridfall.llm.noisy_or import Bags, NoisyOr
from gridfall.llm.words import (
    Lists,
    Words,
    combine_hashes,
    hash_spans,
    concat_utf8,
    runs,
)
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.storage import WorkFolder

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
MAX_OCCURRENCES = 2_000_000
MAX_CUES = 4096

_STEM_BYTES = (4, 6, 8)
# A candidate cue must be overrepresented in toxic documents by at least this many standard errors.
_MIN_Z_SCORE = 3.0


class Sentences:
    """Sentence segmentation and cue extraction for a chunk of texts."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = concat_utf8(texts)
        data = data.lower()
        self._codes = codes = np.frombuffer(data, np.uint8)
        in_word = (
            ((codes >= 97) & (codes <= 122))
            | ((codes >= 48) & (codes <= 57))
            | (codes > 127)
        )
        self._words = Words(data, text_offsets, *runs(in_word))
        is_terminator = (codes == 46) | (codes == 33) | (codes == 63)
        self._ends = (
            np.flatnonzero((codes == 10) | (is_terminator & (np.roll(codes, -1) <= 32)))
            + 1
        )

    def cues_by_text(self) -> Lists:
        cues = self._cues()
        return Lists(cues.ravel(), self._words.offsets * cues.shape[1]).distinct()

    def bags(self, lexicon: pd.Index) -> Bags:
        """Encode each text as a bag of sentences, mapping known cues to `lexicon` indices."""
        cues = self._cues()
        cue_ids = lexicon.get_indexer(cues.ravel())
        match_indices = np.flatnonzero(cue_ids >= 0)
        sentence_ids = np.searchsorted(
            self._ends, self._words.starts[match_indices // cues.shape[1]], "right"
        )
        text_ids = np.searchsorted(self._words.bounds, self._ends) - 1
        return Bags(
            cue_ids[match_indices], sentence_ids, text_ids, len(self._words.bounds) - 1
        )

    def spans(
        self, sentence_ids: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whitespace-trimmed code point spans of non-blank sentences within their texts."""
        if not len(sentence_ids):
            return sentence_ids, sentence_ids
        non_space = np.flatnonzero(self._codes > 32)
        starts = non_space[
            np.searchsorted(non_space, np.append(0, self._ends)[sentence_ids])
        ]
        ends = non_space[np.searchsorted(non_space, self._ends[sentence_ids]) - 1] + 1
        continuation_offsets = np.flatnonzero(self._codes >> 6 == 2)
        starts, ends, text_starts = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (starts, ends, self._words.bounds[text_ids])
        )
        return starts - text_starts, ends - text_starts

    def _cues(self) -> np.ndarray:
        data = self._words.data
        starts = self._words.starts
        ends = self._words.ends
        prefix_hashes = (
            combine_hashes(
                hash_spans(data, starts, np.minimum(ends, starts + size)), size
            )
            for size in _STEM_BYTES
        )
        return np.column_stack([hash_spans(data, starts, ends), *prefix_hashes])


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray
    noisy_or: NoisyOr

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS,
        max_cues: int = MAX_CUES,
        max_occurrences: int = MAX_OCCURRENCES,
    ) -> "ToxicityModel":
        """Train on at most `max_rows` full documents with 0/1 `labels` (`doc_id`, `label`).

        Spark selects the `max_cues` cues most associated with label 1. Their occurrences are
        collected to the driver for as many documents as fit within `max_occurrences`. Null labels
        are ignored and texts are deduplicated. Unless both classes are present, no cues are
        selected and every document gets the same score.
        """
        sample = (
            labelled_sample(documents, labels, label, max_rows)
            .drop("doc_id")
            .distinct()
        )
        with WorkFolder(documents.sparkSession, "toxicity") as folder:
            sample, metrics = save_with_metrics(
                sample, "sample", folder, share=F.avg("label")
            )
            cues, z_scores = _select_toxic_cues(
                sample, metrics["share"] or 0.0, max_cues
            )
            occurrences = save_table(
                _extract_cue_occurrences(sample, cues), "occurrences", folder
            )
            bags, bag_labels = _collect_bags(occurrences, max_rows, max_occurrences)
        model = NoisyOr.fit(bags, bag_labels, start=np.log1p(z_scores - _MIN_Z_SCORE))
        is_active = model.weights > 0
        return cls(cues[is_active], NoisyOr(model.weights[is_active], model.leak))

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's `doc_id`, the `score` of its full `text`, and its flagged `sentences`.

        Sentences (`start`, `end`, `score`) are flagged when they reach `threshold`. If only the
        document as a whole reaches it, the top-scoring sentences are flagged. Null or empty text
        gets the minimum score and no sentences. Rows with null or duplicate IDs are preserved,
        identical texts get the same score, extra columns are ignored, and empty input returns
        no rows.
        """

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            sentences = Sentences(chunk["text"])
            bags = sentences.bags(self._lexicon)
            doc_scores, sentence_scores = self.noisy_or.probabilities(bags)
            max_scores = np.zeros(bags.count)
            np.maximum.at(max_scores, bags.owners, sentence_scores)
            cutoffs = np.where(
                doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
            )
            flagged = np.flatnonzero(
                (sentence_scores >= cutoffs[bags.owners]) & (sentence_scores > 0)
            )
            scored_spans = pa.StructArray.from_arrays(
                [
                    *sentences.spans(flagged, bags.owners[flagged]),
                    sentence_scores[flagged],
                ],
                ["start", "end", "score"],
            )
            offsets = np.searchsorted(bags.owners[flagged], np.arange(bags.count + 1))
            spans_by_doc = pa.ListArray.from_arrays(
                offsets.astype(np.int32), scored_spans
            )
            return {
                "doc_id": chunk["doc_id"],
                "score": doc_scores,
                "sentences": spans_by_doc,
            }

        sentence_type = "struct<start: long, end: long, score: double>"
        schema = f"doc_id long, score double, sentences array<{sentence_type}>"
        return map_chunks(select_texts(documents), score_chunk, schema)

    def clean_documents(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score below `threshold`, keeping all columns."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.noisy_or.probabilities(Sentences(texts).bags(self._lexicon))[0]
            )

        return documents.where(
            apply_text_udf(score_texts, "double", "text") < threshold
        )

    @cached_property
    def _lexicon(self) -> pd.Index:
        return pd.Index(self.cues)


def _select_toxic_cues(
    sample: DataFrame, base_rate: float, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top cues and the z-scores of their toxic document rates against `base_rate`."""

    def count_cues(batch: pa.RecordBatch) -> dict:
        chunk_cues = [
            Sentences(batch["text"][part]).cues_by_text()
            for part in chunks(batch["text"])
        ]
        cue_ids, cues = pd.factorize(
            np.concatenate([lists.values for lists in chunk_cues])
        )
        labels = np.repeat(
            batch["label"], np.concatenate([lists.sizes for lists in chunk_cues])
        )
        return {
            "cue": cues,
            "texts": np.bincount(cue_ids),
            "toxic": np.bincount(cue_ids, labels),
        }

    counts = map_chunks(
        sample, count_cues, "cue long, texts long, toxic double", BUCKET_TEXT_BYTES // 4
    )
    doc_freq = F.sum("texts")
    z_score = F.try_divide(
        F.sum("toxic") - base_rate * doc_freq,
        F.sqrt(base_rate * (1 - base_rate) * (doc_freq + 2)),
    )
    candidates = (
        counts.groupBy("cue")
        .agg(z_score.alias("excess"))
        .where(f"excess >= {_MIN_Z_SCORE}")
    )
    top_cues = candidates.orderBy(F.desc("excess"), "cue").limit(max_cues).toArrow()
    return top_cues["cue"].to_numpy(), top_cues["excess"].to_numpy()


def _extract_cue_occurrences(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    """Return each text's `label`, sampling hash (`draw`), and `cues` with their `sentences`."""
    lexicon = pd.Index(cues)

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        bags = Sentences(chunk["text"]).bags(lexicon)
        row_indices = bags.owners[bags.instances]
        return {
            "draw": chunk["draw"],
            "label": chunk["label"],
            "cues": Lists.of_rows(bags.cues, row_indices, bags.count).to_arrow(),
            "sentences": Lists.of_rows(
                bags.instances, row_indices, bags.count
            ).to_arrow(),
        }

    hashed_sample = sample.withColumn("draw", F.xxhash64("text", "label"))
    return map_chunks(
        hashed_sample,
        encode_chunk,
        "draw long, label int, cues array<long>, sentences array<long>",
    )


def _collect_bags(
    occurrences: DataFrame, max_rows: int, max_occurrences: int
) -> tuple[Bags, np.ndarray]:
    sizes = occurrences.select("draw", F.array_size("cues").alias("size"))
    sizes = sizes.orderBy("draw").limit(max_rows).toArrow()
    sampled_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_occurrences
    ]
    is_sampled = (
        F.col("draw") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    table = occurrences.where(is_sampled).toArrow().sort_by("draw")
    sentences = Lists.of_arrow(table["sentences"])
    instances, keys = pd.factorize(sentences.rows << 32 | sentences.values)
    bags = Bags(
        Lists.of_arrow(table["cues"]).values, instances, keys >> 32, table.num_rows
    )
    return bags, table["label"].to_numpy()
