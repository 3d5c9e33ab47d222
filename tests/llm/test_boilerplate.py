from collections import Counter

from gridfall.llm import jobs
from gridfall.llm.boilerplate import (
    MIN_PAGES,
    PAGE_RATIO_THRESHOLD,
    drop_boilerplate,
    extract_host,
)
from gridfall.llm.corpus import read_corpus_table
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows

RESULT_COLUMNS = ("doc_id", "text", "dropped_lines")


def brute_force(rows, ratio=PAGE_RATIO_THRESHOLD, min_pages=MIN_PAGES):
    pages_per_site = Counter(site for _, _, site in rows)
    pages_per_line = Counter(
        (site, line)
        for _, text, site in rows
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if count >= min_pages and count / pages_per_site[key[0]] > ratio
    }
    for doc_id, text, site in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (site, line.strip(" \t\r")) not in boilerplate
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines)


def test_detects_boilerplate_per_site(spark):
    rows = [(i, f"Menu\n\nstory {i}\n Menu \r", "a") for i in range(4)]
    rows += [(i, f"At the ratio\nstory {i}", "a") for i in range(4, 7)]
    rows += [(7, "Menu", "a"), (8, None, "a"), (9, "Echo\nEcho\nEcho\nEcho", "a")]
    rows += [(10, "Menu\nsmall", "b"), (11, "Menu\nsite", "b")]
    result = (
        drop_boilerplate(documents(spark, rows), ratio=0.3)
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert sort_rows(result) == sort_rows(brute_force(rows, 0.3))
    text_by_id = {row.doc_id: row.text for row in result}
    assert (text_by_id[0], text_by_id[7], text_by_id[8]) == ("\nstory 0", "", None)
    assert all(text_by_id[i] == rows[i][1] for i in (4, 9, 10))


def test_accepts_url_host_as_site_key(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80/2",
        "https://a.example",
        "no url",
        None,
    ]
    pages_df = spark.createDataFrame(
        [(url, "Menu", 9) for url in urls], "url string, text string, dropped_lines int"
    )
    result_df = drop_boilerplate(pages_df, extract_host("url")).sort("url").drop("url")
    assert result_df.collect() == [("Menu", 0), *[("", 1)] * 3, ("Menu", 0)]


def test_handles_edge_case_rows(spark):
    many_lines = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (*row, None) for row in make_edge_case_rows() + make_edge_case_rows()[6:7]
    ] + [(20, many_lines, "long")] * 3
    docs_df = documents(spark, rows)
    result_df = drop_boilerplate(docs_df)
    assert result_df.columns == [*docs_df.columns, "dropped_lines"]
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        brute_force(rows)
    )
    assert drop_boilerplate(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows = docs_df.select("doc_id", "text", "source").collect()
    result = (
        jobs.texts_without_boilerplate(spark, sample_dir)
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert sort_rows(result) == sort_rows(brute_force(rows))
    assert any(row.dropped_lines for row in result)
