"""Tests for the corpus pipeline. A made-up word stands in for toxic language."""

import random

import pytest

import corpus_pipeline
from gridfall.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_words,
    generate_text,
    sort_rows,
)

FOOTER = "Subscribe to our letter."


@pytest.fixture(scope="module")
def stories():
    rng = random.Random(13)
    return [generate_text(rng, 12) for _ in range(300)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, stories):
    """Write a corpus: IDs < 200 are clean; the rest are toxic, duplicate, contaminated or boilerplate."""
    benchmark_text = generate_text(random.Random(14), 3)
    texts = [f"{story}\n{FOOTER}" for story in stories[:200]]
    texts += [f"{story} Kalo grubnik mita." for story in stories[200:290]]
    texts += [
        stories[0],
        stories[1] + " More.",
        f"{stories[290]} {benchmark_text.upper()}",
        FOOTER,
    ]
    tables = {
        "documents": documents(
            spark, [(i, text, f"s{i % 2}") for i, text in enumerate(texts)]
        ),
        "labels": spark.range(290).selectExpr(
            "id AS doc_id", "int(id >= 200) AS toxic"
        ),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_packs_only_clean_documents_with_footers_removed(spark, folder, stories):
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens").collect()
    assert sorted(pieces) == [
        (i, len(reference_words(stories[i])) + 1) for i in range(200)
    ]


def test_line_removal_updates_n_chars(spark, folder):
    rows = [(i, f"é{i}\n{FOOTER}") for i in range(3)]
    result_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, rows), folder
    )
    assert sorted(result_df.select("text", "n_chars").collect()) == [
        (f"é{i}", 2) for i in range(3)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = make_edge_case_rows()
    result_df = stage(spark, documents(spark, rows), folder)
    if name == "packing":
        assert result_df.where("first_token = 0").count() == len(rows)
    else:
        duplicate_indices = (4, 7, 10) if name == "near_duplicates" else ()
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        expected = [row for i, row in enumerate(rows) if i not in duplicate_indices]
        assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(
            expected
        )
    assert stage(spark, documents(spark, []), folder).collect() == []
