"""Builders for small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    *(
        "score",
        "key",
        "row",
        "label",
        "n_tokens",
        "n_shingles",
        "count",
        "site",
        "lines",
        "spans",
    ),
    *("cluster", "rules", "repeat", "fingerprint", "serial", "column_0", "odd.name"),
)

_SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ré", "sö", "ta", "vi", "zu", "ban", "dor")
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, k=count)


def generate_text(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 12))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice((". ", ". ", ".\n")) for sentence in sentences
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build (doc_id, text) rows with null, blank, duplicate, non-ASCII and very long values."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 4)
    shared_text = generate_text(rng, 5)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "oNE"),
        (6, "Ünï 日本語 \U0001f600 a\x00b\xa0c É é"),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, shared_text),
        (8, generate_text(rng, 5)),
        (None, shared_text),
        (None, None),
        (-(2**62), generate_text(rng, 3)),
        (2**62, generate_text(rng, 25_000)),
        (9, "x" * 300_000 + " " + "7" * 100_000 + " @"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) rows, plus colliding columns."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    df = spark.createDataFrame(full_rows, schema).coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def reference_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def reference_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = reference_words(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def sort_rows(rows) -> list[tuple]:
    """Sort rows for a null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
