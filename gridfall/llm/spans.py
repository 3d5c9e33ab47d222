"""Labelled text spans. Offsets are zero-based code point indices, and the end is exclusive."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.corpus import sanitize_text
from gridfall.session import ship_package

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def listed(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with `<kind>`. Overlapping spans are merged and use the first one's kind."""
    ship_package(SparkSession.active())

    @F.arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        parsed_spans = (
            [Span(**span) for span in row or ()] for row in span_lists.to_pylist()
        )
        return pa.array(map(_redact, texts.to_pylist(), parsed_spans), pa.string())

    return redact(sanitize_text(text), spans)


def _redact(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
