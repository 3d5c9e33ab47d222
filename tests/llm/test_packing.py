import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from gridfall.llm import jobs
from gridfall.llm.packing import (
    SEQUENCE_CAPACITY,
    MAX_PIECES_PER_SOURCE,
    BestFitPacker,
    pack,
    pack_documents,
)
from tests.llm.corpora import documents, make_edge_case_rows, reference_words, sort_rows

ITEM_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
KINDS = st.none() | st.integers(0, 3)


def validate_and_group_bins(
    pieces, capacity=SEQUENCE_CAPACITY, max_per_source=MAX_PIECES_PER_SOURCE
):
    """Group pieces by bin, asserting no gaps, overflows, or source or cluster limit violations."""
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.n_tokens)):
        assert piece.offset == sum(previous.n_tokens for previous in bins[piece.bin_id])
        assert piece.offset + piece.n_tokens <= capacity
        bins[piece.bin_id].append(piece)
    for members in bins.values():
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            counts = Counter(
                piece[column] for piece in members if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return bins


@given(st.lists(st.tuples(st.integers(0, 10), KINDS, KINDS)), st.integers(1, 2))
@settings(deadline=None)
def test_places_each_piece_in_best_fit_compatible_bin(pieces, max_per_source):
    packer, bins = BestFitPacker(10, max_per_source), []
    for size, source, cluster in pieces:
        candidates = [
            (-sum(piece[0] for piece in members), bin_id)
            for bin_id, members in enumerate(bins)
            if sum(piece[0] for piece in members) + size <= 10
            and (
                source is None
                or [piece[1] for piece in members].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [piece[2] for piece in members])
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        assert packer.place(size, source, cluster) == (bin_id, -negated_offset)
        bins += [] if candidates else [[]]
        bins[bin_id].append((size, source, cluster))


def test_packs_skewed_groups_densely_and_deterministically(spark):
    rng = random.Random(4)
    rows = [
        (
            i,
            "hot" if i % 3 == 0 else f"s{i % 17}",
            i if i % 10 else 0,
            rng.randint(1, 60),
        )
        for i in range(3000)
    ]
    items_df = spark.createDataFrame(rows, ITEM_SCHEMA)
    pieces = pack(items_df, 128, shard_pieces=500).collect()
    assert sort_rows(
        (p.doc_id, p.source, p.cluster, p.n_tokens) for p in pieces
    ) == sort_rows(rows)
    assert (
        sum(row[3] for row in rows) / 128 / len(validate_and_group_bins(pieces, 128))
        > 0.95
    )
    repartitioned_pieces = pack(
        items_df.repartition(5), 128, shard_pieces=500
    ).collect()
    assert sort_rows(repartitioned_pieces) == sort_rows(pieces)


def test_splits_only_items_exceeding_bin_capacity(spark):
    rows = [
        (1, "a", 1, 10),
        (2, "a", 2, 21),
        (3, None, None, None),
        (4, None, None, -5),
    ]
    pieces = pack(spark.createDataFrame(rows, ITEM_SCHEMA), 10).collect()
    validate_and_group_bins(pieces, 10)
    expected = [(1, 0, 10), (2, 0, 10), (2, 10, 10), (2, 20, 1), (3, 0, 0), (4, 0, 0)]
    assert sorted((p.doc_id, p.first_token, p.n_tokens) for p in pieces) == expected


def test_handles_edge_cases_and_empty_input(spark):
    pieces = pack_documents(documents(spark, make_edge_case_rows())).collect()
    validate_and_group_bins(pieces)
    actual_counts = Counter()
    expected_counts = Counter()
    for piece in pieces:
        actual_counts[piece.doc_id] += piece.n_tokens
    for doc_id, text in make_edge_case_rows():
        expected_counts[doc_id] += len(reference_words(text)) + 1
    assert actual_counts == expected_counts
    assert len({piece.bin_id for piece in pieces if piece.doc_id == 7}) == 2
    assert pack_documents(documents(spark, [])).collect() == []


def test_near_duplicates_never_share_a_bin(spark, tmp_path):
    # Synthetic text pairs that share six of their eight shingles, some with null or duplicate IDs.
    rows = [
        (
            doc_id,
            " ".join(f"w{pair}.{i}" for i in range(shift, shift + 11)),
            f"{pair}/{shift}",
        )
        for pair in range(40)
        for shift, doc_id in enumerate(
            [(None, None), (pair, pair), (pair, 100 + pair)][pair % 3]
        )
    ]
    rows += [(200, "like no other", "40/0"), (201, None, "41/0")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert sort_rows((p.doc_id, p.source) for p in pieces) == sort_rows(
        row[::2] for row in rows
    )
    assert len({(p.source.split("/")[0], p.bin_id) for p in pieces}) == len(rows)
    assert len(validate_and_group_bins(pieces)) == 2
    assert [p.doc_id for p in pieces if p.cluster is None] == [201]


def test_job_packs_sample_data_densely(spark, sample_dir):
    pieces = jobs.packed_sequences(spark, sample_dir).collect()
    assert (
        sum(piece.n_tokens for piece in pieces)
        / SEQUENCE_CAPACITY
        / len(validate_and_group_bins(pieces))
        > 0.95
    )
