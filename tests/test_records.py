"""Test JSON pages at and beyond the limits of Spark's VARIANT type, using synthetic edge cases."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridfall.functions import exact_json
from gridfall.functions.documents import exceeds_variant_limits
from gridfall.plans.quality import debatch_players, reject_counts
from gridfall.sources.pages import quarantine_pages, read_paged_json
from gridfall.sources.tables import read_table
from gridfall.warehouse.jobs import route_players
from tests.feeds import NOON, collect_sorted, write_feeds

VALID_RECORD = '{"id": "plain", "data": {"nat": "NO"}}'
EXTREME_PROFILES = {
    "string": '{"x": "' + "s" * 20_000_001 + '"}',
    "key": '{"' + "k" * 50_001 + '": 1}',
    "depth": '{"x": ' + "[" * 1001 + "]" * 1001 + "}",
    "digits": '{"x": ' + "7" * 1001 + "}",
    "fraction": '{"x": [-0.' + "3" * 41 + "]}",
    "exponent": '{"x":1e400 }',
}
LONG_IDS = ("1234567890" * 4, "1234567890" * 3 + "1234567891")
JSON_FRAGMENTS = st.sampled_from(
    [*'[]{}:, \n"\\-.e', "0", "12", "null", '"a"', '"\\u00e9"', '"a":', "[1]", "{}"]
)


@given(
    st.lists(JSON_FRAGMENTS, max_size=8).map("".join),
    st.sampled_from(["%s", "[%s]", "[{%s}]"]),
)
@settings(deadline=None, max_examples=1500)
def test_json_splitter_matches_stdlib_parser(content, template):
    text = template % content
    try:
        expected = json.loads(text)
    except ValueError:
        with pytest.raises(ValueError):
            exact_json.elements(text)
    else:
        elements = exact_json.elements(text)
        parsed = elements and [json.loads(element) for element in elements]
        assert parsed == (expected if isinstance(expected, list) else None)
        assert json.loads(exact_json.stand_in(text)) == expected


def test_stand_in_preserves_short_fields_of_oversized_record():
    record = {"data": {"nat": "NO", "a": "x" * 3_000_000, "b": "y" * 3_000_000}}
    assert json.loads(exact_json.stand_in(json.dumps(record)))["data"]["nat"] == "NO"


def test_pages_exceeding_variant_limits_are_parsed_losslessly(spark, tmp_path):
    bodies = [
        f'[{VALID_RECORD}, {{"id": "{name}", "data": {profile}}}]'
        for name, profile in EXTREME_PROFILES.items()
    ]
    bodies.append(f'[{{"id": {LONG_IDS[0]}, "data": null}}, {{"id": {LONG_IDS[1]}}}]')
    feeds_dir = write_feeds(
        tmp_path,
        player_blobs=[(body, NOON) for body in bodies],
        player_pages=[
            (1, 1, page_number, 200, body)
            for page_number, body in enumerate([*bodies, "[]"])
        ],
    )
    actual = collect_sorted(
        route_players(spark, feeds_dir), "player_id", "layer", "detail_keys", "details"
    )
    expected = [
        *[("plain", "prepared", "nat", '{"nat": "NO"}')] * len(EXTREME_PROFILES),
        *(
            (name, "prepared", text.split('"')[1], text)
            for name, text in EXTREME_PROFILES.items()
        ),
        (LONG_IDS[0], "prepared", None, "null"),
        (LONG_IDS[1], "error", "id", f'{{"id": {LONG_IDS[1]}}}'),
    ]
    assert [(row[0], hash(row)) for row in actual] == [
        (row[0], hash(row)) for row in sorted(expected)
    ]
    states = collect_sorted(read_paged_json(spark, feeds_dir), "state", "record_count")
    assert states == [("data", 2)] * len(bodies) + [("end", None)]


def test_typical_pages_do_not_need_python_fallback(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "player_blobs")
    assert pages_df.where(exceeds_variant_limits(pages_df.player_blob)).count() == 0


def test_invalid_pages_are_logged_and_quarantined_unchanged(spark, tmp_path, caplog):
    invalid_pages = {
        "": "invalid_json",
        "[1] [2]": "invalid_json",
        "[" * 2000: "invalid_json",
        " null ": "not_array",
        "9" * 2000: "not_array",
    }
    pages = [(body, NOON) for body in (*invalid_pages, "[ ]", f"[{VALID_RECORD}, 1e5]")]
    feeds_dir = write_feeds(
        tmp_path, player_blobs=pages, player_pages=[(1, 1, 0, 500, "busy")]
    )
    counts = collect_sorted(quarantine_pages(spark, feeds_dir, f"{tmp_path}/out"))
    assert [row[2:] for row in counts[:4]] == [(0, 0, False)] * 4
    assert [row[1:] for row in counts[4:]] == [
        ("data", 1, 2, False),
        ("empty", 1, 0, False),
        ("invalid_json", 3, 0, True),
        ("not_array", 2, 0, True),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantined_pages")
    assert dict(collect_sorted(quarantined_df, "body", "state")) == invalid_pages
    assert "Quarantined 5 player pages" in caplog.text
    for job in (debatch_players, reject_counts, route_players):
        caplog.clear()
        job(spark, feeds_dir)
        assert "5 player pages are no JSON arrays" in caplog.text
