"""Test move validation rules individually and against a Python reference on generated rows."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from gridfall.operators.gate import (
    validate_games,
    flag_game_validity,
    split_moves_by_validity,
)
from gridfall.schemas import QUALITY_FLAG_COLUMN
from tests.feeds import NOON, changed, game, collect_sorted, staged

VALID_VALUES = {
    "player_id": [None],
    "move_number": [None, "0", "007", "2147483647"],
    "grid_column": [None, "0", "000000000004"],
    "result": [None, "draw"],
}
INVALID_VALUES = {
    "player_id": ["", "A", "a "],
    "move_number": [
        "",
        "-1",
        "+3",
        " 3",
        "3\n",
        "3.0",
        "1e0",
        "５",
        "2147483648",
        '"3"',
    ],
    "grid_column": ["", "5", "05", "2 ", "7" * 30],
    "result": ["Win", "win ", "tie"],
}


def test_single_value_determines_game_validity(spark):
    rows, expected = [], {}
    for is_valid, cases in ((True, VALID_VALUES), (False, INVALID_VALUES)):
        for field, value in (
            (field, value) for field in cases for value in cases[field]
        ):
            expected[f"{field}={value}"] = is_valid
            rows += changed(game(f"{field}={value}", "a", "b"), 2, **{field: value})
    assert (
        dict(
            collect_sorted(
                validate_games(staged(spark, rows)), "game_id", QUALITY_FLAG_COLUMN
            )
        )
        == expected
    )


def test_null_game_id_is_invalid_but_empty_game_id_is_valid(spark):
    rows = game(None, "a", "b") + game("", "a", "b")
    quality_flags = collect_sorted(
        flag_game_validity(staged(spark, rows)), "game_id", QUALITY_FLAG_COLUMN
    )
    assert set(quality_flags) == {(None, False), ("", True)}


def _is_null_or_in_range(text: str | None, max_value: int) -> bool:
    return text is None or bool(re.fullmatch("[0-9]+", text)) and int(text) <= max_value


_NUMBERS = st.sampled_from([None, *"1234"]) | st.text("0149 +-.", max_size=11)
_GAME_ROWS = st.tuples(
    st.none() | st.integers(0, 12).map(str),
    st.sampled_from([None, "a", "b", ""]),
    _NUMBERS,
    st.sampled_from([None, *"012345"]),
    st.sampled_from([None, "", "win", "draw", "WIN"]),
    st.just(NOON),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(_GAME_ROWS, min_size=25, max_size=40))
def test_staged_rows_are_split_by_game_validity(spark, rows):
    def is_valid_game(game_id: str | None) -> bool:
        game_rows = [row for row in rows if row[0] == game_id]
        has_valid_values = all(
            _is_null_or_in_range(row[2], 2**31 - 1)
            and _is_null_or_in_range(row[3], 4)
            and row[4] != "WIN"
            for row in game_rows
        )
        return (
            game_id is not None
            and has_valid_values
            and len({row[1] for row in game_rows} - {None}) == 2
        )

    def cast_row(row: tuple) -> tuple:
        return (*row[:2], *(text and int(text) for text in row[2:4]), *row[4:])

    prepared_df, error_df = split_moves_by_validity(
        flag_game_validity(staged(spark, rows).repartition(3))
    )
    assert Counter(collect_sorted(prepared_df)) == Counter(
        cast_row(row) for row in rows if is_valid_game(row[0])
    )
    assert Counter(collect_sorted(error_df)) == Counter(
        row for row in rows if not is_valid_game(row[0])
    )
