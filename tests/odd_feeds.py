"""Generate random feeds of mostly edge-case rows. All data, including corruption, is synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.feeds import (
    DRAWN,
    FIRST_WINS,
    changed,
    csv_line,
    game,
    page,
    make_player_record,
    write_feeds,
)

# IDs that differ only in padding or case, or that sort differently in UTF-16 and by code point.
PLAYERS = [
    "",
    " ",
    "07",
    "7",
    "9",
    "10",
    "a",
    "A",
    "～",
    "\U0001f600",
    *map(str, range(20, 26)),
]
# Just before the spring DST gap in Europe/Berlin.
START = datetime(2024, 3, 31, 1, 30)

_CORRUPT_VALUES = {
    "game_id": [None, "", "007", "7"],
    "player_id": [None, None, "", "intruder"],
    "move_number": [None, "0", "1", "01", "2", "17", "2147483647", "2147483648"]
    + ["+3", "3\n", "", "٣"],
    "grid_column": [None, "0", "1", "4", "0004", "5", " 2", "-1", ""],
    "result": [None, None, "", "win", "win", "draw", "Win", "win "],
}
_WINNING_LINES = [
    *([(row, column) for column in range(4)] for row in range(4)),
    *([(row, column) for row in range(4)] for column in range(4)),
    [(step, step) for step in range(4)],
    [(step, 3 - step) for step in range(4)],
]


def play_random_game(rng: Random) -> tuple[str, str]:
    """Simulate a random legal game and return the columns played and the result."""
    board, columns = {}, ""
    for turn in range(16):
        column = rng.choice([c for c in "1234" if columns.count(c) < 4])
        board[columns.count(column), int(column) - 1] = turn % 2
        columns += column
        if any(
            all(board.get(cell) == turn % 2 for cell in line) for line in _WINNING_LINES
        ):
            return columns, "win"
    return columns, "draw"


def write_edge_case_feeds(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    # Runs 2 and 3 have the same start time, and load IDs are not in chronological order.
    day_offsets = {9: -2, 2: 0, 3: 0, 4: 1, 5: 2, 6: 3, 7: 4, 8: 5, 1: 6, 10: 7, 11: 8}
    snapshot_ids = (
        {3, 5, 6, 7} if seed == 0 else set(rng.sample(sorted(day_offsets), 4))
    )
    runs = [
        (n, START + timedelta(days=day, hours=1), n in snapshot_ids)
        for n, day in day_offsets.items()
    ]
    return write_feeds(
        output_dir,
        game_moves=_generate_game_moves(rng),
        player_blobs=_generate_player_blobs(rng),
        load_runs=runs,
        move_lines=_generate_move_lines(rng),
        player_pages=_generate_player_pages(rng),
        live_moves=_generate_live_moves(rng),
    )


def _generate_edge_case_game(
    rng: Random, game_id: str, created_at: datetime = START
) -> list[tuple]:
    first_player, second_player = rng.sample(
        [*PLAYERS, *(str(rng.randrange(100, 220)) for _ in range(5))], 2
    )
    columns, result = play_random_game(rng)
    columns, result = rng.choice(
        [(columns, result)] * 8
        + [
            (columns[:-2], ""),
            (columns + "3", result),
            (columns, "draw"),
            ("1111122", "win"),
        ]
    )
    rows = game(game_id, first_player, second_player, columns, result, created_at)
    while rng.random() < 0.5:
        index = rng.choice([0, -1, rng.randrange(len(rows))])
        field = rng.choice(list(_CORRUPT_VALUES))
        corrupted_rows = changed(
            rows, index, **{field: rng.choice(_CORRUPT_VALUES[field])}
        )
        late_row = changed(
            rows, index, create_timestamp=created_at + timedelta(days=3)
        )[index]
        rows = rng.choice(
            [
                corrupted_rows,
                [*rows, corrupted_rows[index]],
                [*rows, late_row],
                rows[1:] or rows,
                rows * 2,
            ]
        )
    return rows


def _generate_game_moves(rng: Random) -> list[tuple]:
    game_ids = [
        *map(str, range(400)),
        "007",
        "cup-1",
        "9" * 18,
        "1" * 19,
        "～",
        "\U0001f600",
    ]
    day_offsets = [-70, -69, -62, -41, -40, -34, -27, -1, 0, 1]
    games = [
        _generate_edge_case_game(
            rng, n, START + timedelta(days=rng.choice(day_offsets), hours=1)
        )
        for n in game_ids
    ]
    games += [game(f"trade-{n}", "island-a", "island-b", FIRST_WINS) for n in range(3)]
    games += [
        game(f"chain-{n}", f"link-{n}", f"link-{n + 1}", DRAWN, "draw")
        for n in range(12)
    ]
    games += [
        game("long", "7", "9", DRAWN + "12", "draw"),
        game("long-gap", "7", "9", DRAWN + "123")[:-2]
        + [("long-gap", "7", "19", "3", "", START)],
        game("long-clash", "7", "9", DRAWN + "1")
        + [("long-clash", "7", "17", "2", "", START)],
    ]
    rows = [row for rows in games for row in rows]
    return rng.sample(rows, len(rows))


def _generate_edge_case_record(rng: Random) -> object:
    values_by_field = {
        "nat": ["NO", "NO", "BR", "br", "", None, 7, "～", "\U0001f600"],
        "email": [None, "", " ", 5, " A@x.example ", "a@X.example", "É@x.example"]
        + ['"q",\n@x.example', *[f"{rng.randrange(500)}@x.example"] * 12],
        "cell": [None, 5, "a@x.example", *[f"000-{rng.randrange(200)}"] * 6],
        "gender": ["f", "m", None],
        "dob": [
            "1999-12-31 23:59:59",
            "2024-03-31 02:30:00",
            "1500-02-28 00:00:00",
            612345678,
        ],
        "registered": ["2023-02-29 00:00:00", "2020-1-1 00:00:00"]
        + ["2020-01-01 24:00:00", "2020-01-01"],
        "name": [{"first": "Ö", "last": None}, "plain", [1]],
        "location": [{"postcode": 1234}, {"postcode": "A 1", "city": ""}, None],
        "a.b": [1, True],
        "a": [{"b": 2.5}, {"b": {"c": {"d": {"e": {"": {"g": [{}], "h": None}}}}}}],
    }
    profile = {
        key: rng.choice(values)
        for key, values in values_by_field.items()
        if rng.random() < 0.9
    }
    player_id = rng.choice(
        [*PLAYERS, 7, None, 2**40, *(rng.randrange(100, 220) for _ in range(30))]
    )
    return rng.choice(
        [{"id": player_id, "data": profile}] * 24
        + [{"id": player_id, "data": value} for value in (None, {}, [], "text")]
        + [
            {"id": player_id, "Data": profile},
            {"data": profile},
            {},
            None,
            ["data"],
            "data",
            3,
        ]
    )


def _generate_edge_case_page(rng: Random, size: int) -> str:
    records = [_generate_edge_case_record(rng) for _ in range(size)]
    return json.dumps(
        records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _generate_player_blobs(rng: Random) -> list[tuple]:
    pages = [_generate_edge_case_page(rng, 12) for _ in range(25)]
    pages += [
        pages[0],
        "[]",
        "null",
        '{"id": 1, "data": {}}',
        pages[1][:-5],
        pages[2] + "]",
    ]
    pages.append('[{"id": "same", "data": {"x": "é", "y": 1}}]')
    pages.append('[{"data":{"y":1,"x":"\\u00e9"},"id":"same"}]')
    return [(body, START + timedelta(hours=rng.randrange(3))) for body in pages]


def _generate_move_lines(rng: Random) -> list[tuple]:
    files = {
        (5, 0): [],
        (6, 2): ["1,2,3,4"],
        (4, 2): [" "],
        (98, 0): ["\\N,a,1,1,", "\\N,b,2,1,"],
    }
    files[97, 0] = ["\\N,a,1,1,", *map(csv_line, game("1", "a", "b"))]
    redelivered_rows = [
        row for n in range(5) for row in _generate_edge_case_game(rng, f"resent-{n}")
    ]
    split_game = game("split", "7", "9")
    for load_id in (9, 2, 3, 4, 6, 7, 8, 1, 11, 99):
        rows = [
            row
            for n in rng.sample(range(50), 20)
            for row in _generate_edge_case_game(rng, str(n))
        ]
        rows += (
            redelivered_rows
            + split_game[load_id % 2 :: 2]
            + game("continued", "7", "9", DRAWN)[load_id::11]
        )
        lines = [
            csv_line(row).replace("\n", "\r") + rng.choice(["", "\r"]) for row in rows
        ]
        files[load_id, 0], files[load_id, 1] = [*lines[:100], ""], [*lines[100:], "\r"]
    return [
        (*file_key, line_number, line)
        for file_key, lines in files.items()
        for line_number, line in enumerate(
            [rng.choice(["﻿a,b,c,d,e", "x", ""]), *lines], start=1
        )
    ]


def _generate_player_pages(rng: Random) -> list[tuple]:
    duplicate_keys_body = (
        '[{"id": 1, "id": 7, "data": 0, "data": {"nat": "XX", "nat": "BR"}}]'
    )
    rows = [
        (5, 1, 0, 200, "[]"),
        (4, 3, 1, 200, "[]"),
        (6, 3, 0, 200, page(make_player_record(1)) + " x"),
    ]
    for load_id in (9, 2, 3, 4, 6, 7, 8, 1, 10, 99):
        for realm in (1, 2):
            bodies = [
                _generate_edge_case_page(rng, 15),
                "[ ]",
                duplicate_keys_body,
                _generate_edge_case_page(rng, 15),
                "[]",
            ]
            rows += [(load_id, realm, n, 200, body) for n, body in enumerate(bodies)]
            rows += [
                (load_id, realm, 5, 200, page(make_player_record("stale"))),
                (load_id, realm, -1, 500, ""),
            ]
    return [*rows, (8, 3, 0, 503, "[]")]


def _generate_live_moves(rng: Random) -> list[tuple]:
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    delays = [timedelta(0)] * 6 + [hour, -hour, hour + microsecond, -hour - microsecond]
    delays += [hour / 60, hour * 24, hour * 30]
    event_gaps = [timedelta(0), *[timedelta(minutes=1)] * 8]
    event_gaps += [hour / 2, hour / 2 + microsecond, hour / 4, -hour / 4]
    messages = []
    for i in range(90):
        event_time = START + rng.randrange(-200, 600) * hour / 4
        for row in _generate_edge_case_game(rng, str(i % 80)):
            event_time += rng.choice(event_gaps)
            for delay in rng.sample(delays, rng.choice([1, 1, 2])):
                reported_time = None if rng.random() < 0.03 else event_time
                messages.append((*row[:5], reported_time, event_time + delay))
    return [(i, *message) for i, message in enumerate(messages)]
