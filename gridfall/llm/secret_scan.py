"""Scan for secrets using an inverted trigram index.

The index can be persisted and reused when rules are added. Each rule's pattern runs only on the
candidate documents whose postings satisfy its trigram query.
"""

import operator
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.llm.corpus import map_chunks, select_texts
from gridfall.llm.spans import SPANS_SCHEMA, Span
from gridfall.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from gridfall.llm.words import concat_utf8
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_table


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds leftmost non-overlapping `pattern` matches in ASCII mode.

    A match is dropped if its `group` (default: the full match) is under `min_length` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def find(self, text: str) -> list[Span]:
        return [
            Span(self.kind, *match.span())
            for match in self.compiled.finditer(text)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    Rule("bearer", r"(?i)authorization: bearer [\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def build_index(
    documents: DataFrame, trigram_filter: Collection[int] | None = None
) -> DataFrame:
    """Build posting lists (`trigram`, `doc_ids`), optionally restricted to `trigram_filter`.

    Each row covers one batch of documents, which keeps rows small even for very common trigrams
    and avoids a shuffle.
    """
    targets = (
        None if trigram_filter is None else np.array(sorted(trigram_filter), np.uint32)
    )

    def build_postings(batch: pa.RecordBatch) -> dict:
        data, offsets = concat_utf8(batch["text"])
        byte_values = np.frombuffer(data.lower(), np.uint8).astype(np.uint32)
        trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
        positions = (
            np.arange(len(trigrams))
            if targets is None
            else _find_trigram_positions(trigrams, targets)
        )
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + 3 < offsets[row_indices + 1]
        postings = np.sort(
            trigrams[positions[in_bounds]].astype(np.int64) << 32
            | row_indices[in_bounds]
        )
        postings = postings[np.diff(postings, prepend=-1) > 0]
        starts = np.flatnonzero(np.diff(postings >> 32, prepend=-1))
        doc_ids = batch["doc_id"].take(postings % (1 << 32))
        posting_lists = pa.ListArray.from_arrays(
            np.append(starts, len(postings)).astype(np.int32), doc_ids
        )
        return {"trigram": postings[starts] >> 32, "doc_ids": posting_lists}

    return map_chunks(
        select_texts(documents), build_postings, "trigram int, doc_ids array<long>"
    )


def find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each `doc_id` that satisfies any query, with the matching query ids in `rules`."""
    postings_df = index.where(
        F.col("trigram").isin(sorted(_collect_query_trigrams(queries)))
    )
    doc_trigrams = postings_df.select(
        F.explode("doc_ids").alias("doc_id"), "trigram"
    ).groupBy("doc_id")
    doc_trigrams = doc_trigrams.agg(F.collect_set("trigram").alias("trigrams"))
    matches = (
        F.when(_query_to_predicate(query), rule_id)
        for rule_id, query in queries.items()
    )
    return doc_trigrams.select(
        "doc_id", F.array_compact(F.array(*matches)).alias("rules")
    ).where(F.array_size("rules") > 0)


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and the secret `spans` in its full `text`, sorted by start and rule.

    `index` is the output of `build_index` for these documents. If omitted, one is built for only
    the rules' trigrams. A rule with no required trigram scans every document. Null and empty texts
    have no spans. Rows with the same id, including null, share postings but are each verified
    against their own text. Extra columns are ignored, and empty input returns no rows.
    """
    queries = {
        rule_id: build_trigram_query(rule.compiled)
        for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    full_scan_rule_ids = sorted(queries.keys() - indexed_queries.keys())

    texts_df = select_texts(documents)
    if indexed_queries:
        index = (
            build_index(documents, _collect_query_trigrams(indexed_queries))
            if index is None
            else index
        )
        texts_df = lookup_join(
            texts_df,
            save_table(find_candidates(index, indexed_queries), "suspects"),
            ["doc_id"],
            "left",
        )
    else:
        texts_df = texts_df.withColumn("rules", F.lit(None).cast("array<int>"))

    def scan_text(text: str, candidate_rule_ids: list[int] | None) -> list[Span]:
        rule_ids = sorted(full_scan_rule_ids + (candidate_rule_ids or []))
        spans = (span for rule_id in rule_ids for span in rules[rule_id].find(text))
        return sorted(spans, key=lambda span: span.start)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        spans = map(scan_text, batch["text"].to_pylist(), batch["rules"].to_pylist())
        return {"doc_id": batch["doc_id"], "spans": list(spans)}

    return map_chunks(texts_df, scan_batch, f"doc_id long, spans {SPANS_SCHEMA}")


def _find_trigram_positions(trigrams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the positions of target trigrams. A two-byte prefix lookup prunes most candidates."""
    prefix_lookup = np.zeros(1 << 16, bool)
    prefix_lookup[targets >> 8] = True
    positions = np.flatnonzero(prefix_lookup[trigrams >> 8])
    nearest = targets.take(np.searchsorted(targets, trigrams[positions]), mode="clip")
    return positions[nearest == trigrams[positions]]


def _collect_query_trigrams(queries: dict[int, Query]) -> set[int]:
    return set().union(*map(trigrams_in, queries.values()))


def _query_to_predicate(query: Query) -> Column:
    if isinstance(query, int):
        return F.array_contains("trigrams", query)
    logical_op = operator.and_ if isinstance(query, AllOf) else operator.or_
    return reduce(logical_op, map(_query_to_predicate, query.parts))
