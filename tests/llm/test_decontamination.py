import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gridfall.llm import jobs
from gridfall.llm.corpus import read_corpus_table
from gridfall.llm.decontamination import ContaminationDetector, normalised
from gridfall.llm.edit_matching import PassageMatcher, min_substring_distance
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, sort_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring of `text`, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (text_char != pattern_char),
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(("", "a", "c", text[pos] + "b")) + text[pos + 1 :]
        )
    return text


@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=100))
@settings(deadline=None, max_examples=300)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_passage_matcher_finds_all_matches_in_repetitive_text():
    rng = random.Random(6)
    for _ in range(400):
        max_edit_rate = rng.choice((0, 0.1, 0.25))
        passages = ["".join(rng.choices("ab", k=rng.randint(12, 50))) for _ in range(2)]
        edited_passages = [
            apply_random_edits(rng, rng.choice(passages), rng.randint(0, 8))
            for _ in range(2)
        ]
        text = "".join(rng.choices("ab", k=rng.randint(0, 9))).join(edited_passages)
        distances = [reference_edit_distance(passage, text) for passage in passages]
        expected = {
            i: distance
            for i, distance in enumerate(distances)
            if distance <= len(passages[i]) * max_edit_rate + 1e-9
        }
        assert PassageMatcher(passages, max_edit_rate).search(text) == expected


def test_matches_items_within_max_edit_distance_for_any_block_size(spark):
    rng = random.Random(8)
    items = [(i, normalised(generate_text(rng, 5))[:99] + "x") for i in range(6)]
    corrupted_text = "".join(
        "#" if i % 10 == 5 else char for i, char in enumerate(items[1][1])
    )
    injected_texts = [
        items[0][1].upper().replace(" ", "\n "),
        corrupted_text,
        "#" + corrupted_text[1:],
        items[2][1] + items[3][1],
    ]
    rows = [
        (i, f"{generate_text(rng, 3)} |{text}| {generate_text(rng, 3)}")
        for i, text in enumerate(injected_texts)
    ]
    for block_chars in (250, 10_000):
        detector = ContaminationDetector(
            documents(spark, rows),
            spark.createDataFrame(items, ITEM_SCHEMA),
            block_chars=block_chars,
        )
        assert sort_rows(detector.matches().collect()) == [
            (0, 0, 0),
            (1, 1, 10),
            (3, 2, 0),
            (3, 3, 0),
        ]
    assert sort_rows(detector.report().collect()) == [
        (0, True, 1, 0, 0),
        (1, True, 1, 1, 10),
        (2, False, 0, None, None),
        (3, True, 2, 2, 0),
    ]


def test_short_item_matches_only_whole_document(spark):
    docs_df = documents(
        spark, [(1, " What is\n2+2? "), (2, "So what is 2+2? Four."), (3, "")]
    )
    benchmark_df = spark.createDataFrame(
        [(7, "what is 2+2?"), (8, "WHAT IS 2+2?"), (9, "")], ITEM_SCHEMA
    )
    assert sort_rows(
        ContaminationDetector(docs_df, benchmark_df).matches().collect()
    ) == [(1, 7, 0), (1, 8, 0)]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows)
    items = [
        (1, rows[8][1]),
        (1, rows[8][1]),
        (None, rows[13][1][-200:]),
        (2, None),
        (3, " "),
        (4, "one"),
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    detector = ContaminationDetector(docs_df, benchmark_df)
    expected = [
        (doc_id, int(i in (3, 4, 8, 10, 13))) for i, (doc_id, _) in enumerate(rows)
    ]
    assert sort_rows(
        detector.report().select("doc_id", "n_items").collect()
    ) == sort_rows(expected)
    clean_df = detector.clean_documents()
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id, n_items in expected if not n_items
    )
    assert ContaminationDetector(
        docs_df, benchmark_df.limit(0)
    ).clean_documents().count() == len(rows)
    assert (
        ContaminationDetector(documents(spark, []), benchmark_df).report().collect()
        == []
    )


def test_job_finds_exact_matches_in_sample_data(spark, sample_dir):
    docs, items = (
        read_corpus_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_match_ids = {
        row.doc_id
        for row in docs
        if any(item.text.upper() in row.text.upper() for item in items)
    }
    report = jobs.benchmark_contamination(spark, sample_dir).collect()
    assert len(report) == len(docs)
    assert (
        {row.doc_id for row in report if row.distance == 0} == exact_match_ids != set()
    )
