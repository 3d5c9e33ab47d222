"""Builders for small test feeds. All players, addresses and games in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridfall.schemas import FEED_SCHEMAS

NOON = datetime(2024, 1, 10, 12)
# Valid games, encoded as the sequence of board columns played.
FIRST_WINS = "1212121"
SECOND_WINS = "12123242"
DRAWN = "1234123421432143"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in fields.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def staged(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, FEED_SCHEMAS["game_moves"])


def write_feeds(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all feed tables to `folder`. Tables that are not provided are written empty."""
    for name, schema in FEED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def game(
    game_id, first_player, second_player, columns=FIRST_WINS, result="win", at=NOON
) -> list[tuple]:
    """Build the staged rows for a game, with alternating players and `result` on the last move."""
    return [
        (
            game_id,
            (second_player, first_player)[n % 2],
            str(n),
            column,
            result if n == len(columns) else "",
            at,
        )
        for n, column in enumerate(columns, start=1)
    ]


def changed(rows: list[tuple], index: int, **overrides) -> list[tuple]:
    """Return a copy of the staged rows with `overrides` applied to the row at `index`."""
    field_names = [field.split()[0] for field in FEED_SCHEMAS["game_moves"].split(",")]
    rows = list(rows)
    rows[index] = tuple((dict(zip(field_names, rows[index])) | overrides).values())
    return rows


def csv_line(row: tuple) -> str:
    return ",".join("\\N" if field is None else field for field in row[:5])


def csv_text(rows: Iterable[tuple]) -> str:
    return "\n".join(
        ["game_id,player_id,move_number,column,result", *map(csv_line, rows)]
    )


def make_player_record(player_id, nationality="NO", key="data", **profile) -> dict:
    profile = {"nat": nationality, "email": f"p{player_id}@mail.example", **profile}
    return {"id": player_id, key: profile}


def page(*records) -> str:
    return json.dumps(records)


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = map(tuple, result.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def fake_service(responses_by_url: dict[str, list[tuple[int, str]]]):
    """Return a fake HTTP fetcher that serves each URL's responses by page, and 404 past the end."""

    def fetch(url: str) -> tuple[int, str]:
        url_prefix, _, page_number = url.rpartition("page=")
        responses = responses_by_url[url_prefix[:-1]]
        return (
            responses[int(page_number)]
            if int(page_number) < len(responses)
            else (404, "no such page")
        )

    return fetch
