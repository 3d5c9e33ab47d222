"""Tests for move files, page files and the paginated API. All malformed input is synthetic."""

import io
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from gridfall.schemas import MOVE_FIELDS
from gridfall.session import session_settings
from gridfall.sources import service
from gridfall.sources.download import download_move_file
from gridfall.sources.move_files import read_move_files
from gridfall.sources.pages import get_requested_pages, read_page_files
from tests.compare import physical_plan
from tests.feeds import (
    csv_line,
    csv_text,
    fake_service,
    game,
    page,
    make_player_record,
    collect_sorted,
)


def test_field_values_are_preserved_verbatim(spark, tmp_path):
    lines = [
        "﻿h,e,a,d\r",
        "1,a,1,2,\r",
        "",
        "\r",
        '#2, b,"3",\\N,\\n',
        "3,\x00,\r,\\N ,win\r\r",
    ]
    (tmp_path / "moves.csv").write_bytes("\n".join(lines).encode())
    assert collect_sorted(
        read_move_files(spark, str(tmp_path)), *MOVE_FIELDS, "malformed_line"
    ) == [
        ("#2", " b", '"3"', None, "\\n", None),
        ("1", "a", "1", "2", "", None),
        ("3", "\x00", "\r", "\\N ", "win\r", None),
    ]


def test_lines_with_wrong_field_count_are_flagged_as_malformed(spark, tmp_path):
    malformed = [" \t", '"1,2",a,1,1,', "1,a,1,1", "\\N"]
    (tmp_path / "moves.csv").write_text("\n".join(["header", *malformed]))
    actual = collect_sorted(
        read_move_files(spark, str(tmp_path)), "malformed_line", "game_id"
    )
    assert actual == [(line, None) for line in malformed]


def test_file_split_across_partitions_skips_only_the_header(spark, tmp_path):
    rows = [row for n in range(300) for row in game(str(n), "a", "b")]
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text(csv_text(rows))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        moves = collect_sorted(read_move_files(spark, str(tmp_path)), *MOVE_FIELDS)
    assert moves == sorted(row[:5] for row in rows * 2)


@pytest.mark.parametrize("split_bytes", ["4096", "128m"])
def test_first_line_is_treated_as_header_even_if_blank(spark, tmp_path, split_bytes):
    rows = [row for n in range(100) for row in game(str(n), "a", "b")]
    headers = ("", "\r", " ", "1,a,1,1,") * 5
    for index, header in enumerate(headers):
        (tmp_path / f"{index}.csv").write_bytes(
            "\n".join([header, *map(csv_line, rows)]).encode()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        moves_df = read_move_files(spark, str(tmp_path))
    assert collect_sorted(moves_df, *MOVE_FIELDS) == sorted(
        row[:5] for row in rows * len(headers)
    )
    assert moves_df.where("game_id = '7'").coalesce(1).count() == 7 * len(headers)
    assert physical_plan(moves_df).count("FileScan") == 1


def make_fake_urlopen(
    content: bytes, supports_ranges: bool = True, lost_bytes: int = 0
):
    """Return a fake `urlopen` that serves a single file."""

    def fake_urlopen(request, timeout):
        start, end = request.get_header("Range").removeprefix("bytes=").split("-")
        response = io.BytesIO(
            content[int(start) if supports_ranges else 0 : len(content) - lost_bytes]
        )
        response.status, response.headers = 200, {"Content-Length": len(content)}
        if supports_ranges:
            response.status = 206
            response.headers = {"Content-Range": f"bytes {start}-{end}/{len(content)}"}
        return response

    return fake_urlopen


@pytest.mark.parametrize(
    ("part_bytes", "ranges"), [(7, True), (41, True), (999, True), (7, False)]
)
def test_multipart_download_reads_each_line_exactly_once(spark, part_bytes, ranges):
    rows = game("é", "a", "bb") + game("22", "a", "b")
    fake_urlopen = make_fake_urlopen(csv_text(rows).encode(), ranges)
    moves_df = download_move_file(
        spark, "https://files.example/moves.csv", part_bytes, fake_urlopen
    )
    assert collect_sorted(moves_df, *MOVE_FIELDS) == sorted(row[:5] for row in rows)


def test_truncated_download_raises(spark):
    fake_urlopen = make_fake_urlopen(
        csv_text(game("1", "a", "b")).encode(), lost_bytes=3
    )
    with pytest.raises(PythonException, match="broke off"):
        download_move_file(spark, "https://files.example/moves.csv", 60, fake_urlopen)


def test_page_file_must_be_a_single_json_array(spark, tmp_path):
    expected_counts = {
        "[\n1,\n null\n]\n": 2,
        "[]": 0,
        "[1] x": None,
        "[1],[2]": None,
        "[1]]": None,
        "{}": None,
    }
    for index, body in enumerate(expected_counts):
        (tmp_path / f"{index}.json").write_text(body)
    assert (
        dict(
            collect_sorted(
                read_page_files(spark, str(tmp_path)), "body", "record_count"
            )
        )
        == expected_counts
    )


def test_page_files_are_read_once_with_multiple_files_per_task(spark, tmp_path):
    files = {
        tmp_path / f"{index}.json": page(make_player_record(index))
        for index in range(1000)
    }
    for file, body in files.items():
        file.write_text(body)
    pages_df = read_page_files(spark, str(tmp_path))
    # Each read task writes one work table file, so the file count equals the task count.
    assert len(pages_df.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    for file in files:
        file.write_text("changed since")
    assert collect_sorted(pages_df, "body", "record_count") == sorted(
        (body, 1) for body in files.values()
    )
    assert pages_df.select("source_file").distinct().count() == len(files)


def test_each_realm_is_paginated_independently(spark):
    long_realm = [(200, page(make_player_record(n))) for n in range(9)] + [
        (200, "[]"),
        (200, page(make_player_record("stale"))),
    ]
    realms = {
        "long?key=1": long_realm,
        "empty": [(200, "[]")],
        "broken": [long_realm[0], (503, "busy"), long_realm[9]],
    }
    responses_df = service.download_pages(
        spark, list(realms), fake_service(realms), first_wave=4
    )
    assert collect_sorted(
        get_requested_pages(responses_df), "realm_id", "page_number", "state"
    ) == [
        *((0, page_number, "data") for page_number in range(9)),
        (0, 9, "end"),
        (1, 0, "end"),
        (2, 0, "data"),
        (2, 1, "http_error"),
    ]


def test_exceeding_max_pages_raises(spark):
    with pytest.raises(RuntimeError, match="No end after 6 pages"):
        service.download_pages(
            spark, ["realm"], lambda url: (200, "[1]"), 4, max_pages=6
        )


@pytest.mark.parametrize(
    ("faults", "status", "requests"),
    [
        ([], 200, 1),
        ([503, None], 200, 3),
        ([404], 404, 1),
        ([None] * 3, service.NO_RESPONSE_STATUS, 3),
    ],
)
def test_only_transient_errors_are_retried(monkeypatch, faults, status, requests):
    requested_urls = []

    def fake_urlopen(url, timeout):
        requested_urls.append(url)
        if len(requested_urls) <= len(faults):
            code = faults[len(requested_urls) - 1]
            raise HTTPError(url, code, "", None, None) if code else TimeoutError()
        response = io.BytesIO(b"[]")
        response.status = 200
        return response

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    assert service.http_get("https://players.example", pause=0)[0] == status
    assert len(requested_urls) == requests
