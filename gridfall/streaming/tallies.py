"""Running totals in keyed streaming state, so that processing cost scales with batch size.

State for a game or player is read only when a matching row arrives. Ids that differ only in their
last two digits share a state key, which avoids most calls into Python while limiting each key to
111 ids. Rows are pre-aggregated within each Arrow batch, so a hot key cannot overload a task.

For each state key, every column is converted to pandas separately, which costs far more than
processing the key's rows. The counters for each game and player are therefore passed in as one
array, and output is returned as a single pandas block.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from gridfall.functions.moves import (
    PLAYERS_PER_GAME,
    is_invalid_move,
    cast_numeric_fields,
)
from gridfall.plans.reporting import GAME_PLAYER_CONDITIONS
from gridfall.session import ship_package

PLAYER_CHANGE_SCHEMA = (
    "player_id string, game_id string, won bigint, lost bigint, drew bigint, sign int"
)

# Updates one state key's totals in place from the input rows and returns the output rows.
StateUpdateFn = Callable[[dict, Iterator[tuple]], Iterable[tuple]]


def compute_game_player_changes(
    moves: DataFrame, predicate: Callable[..., bool] | None = None
) -> DataFrame:
    """Emit per-player counters for each valid game a batch changes (`sign` -1 before, 1 after).

    `predicate` receives a player's counters in `GAME_PLAYER_CONDITIONS` order and filters the
    output inside the Python worker, where Spark cannot push down a later filter. The state still
    includes all players.
    """

    def update_state(games: dict, rows: Iterator[tuple]) -> Iterator[tuple]:
        for game_id, player_counters, sign in _apply_game_updates(games, rows):
            for player_id, counters in player_counters.items():
                if predicate is None or predicate(*counters):
                    yield game_id, player_id, *counters, sign

    counter_fields = ", ".join(f"{name} bigint" for name in GAME_PLAYER_CONDITIONS)
    schema = f"game_id string, player_id string, {counter_fields}, sign int"
    return _apply_with_state(_seats(moves), update_state, schema)


def compute_player_changes(moves: DataFrame) -> DataFrame:
    """Like `compute_game_player_changes`, but count each player's won/lost/drawn summary rows."""

    def update_state(games: dict, rows: Iterator[tuple]) -> Iterator[tuple]:
        for game_id, player_counters, sign in _apply_game_updates(games, rows):
            wins, draws, *openings_by_column = map(sum, zip(*player_counters.values()))
            wins_by_player = {
                player_id: counters[0]
                for player_id, counters in player_counters.items()
                if player_id is not None
            }
            openings, attributed_wins = sum(openings_by_column), sum(
                wins_by_player.values()
            )
            for player_id, player_wins in wins_by_player.items():
                outcome_counts = (
                    player_wins,
                    attributed_wins - player_wins,
                    wins + draws - attributed_wins,
                )
                yield player_id, game_id, *(
                    openings * count for count in outcome_counts
                ), sign

    return _apply_with_state(_seats(moves), update_state, PLAYER_CHANGE_SCHEMA)


def track_single_game_players(changes: DataFrame) -> DataFrame:
    """Emit each changed player with their game id if they have exactly one game, otherwise null.

    `changes` must match `PLAYER_CHANGE_SCHEMA`. Game ids are encoded as integers and summed with
    their signs, so when one game remains, the sum decodes to its id.
    """
    totals = changes.mapInArrow(
        _preaggregate_players, "player_id string, totals binary"
    )
    return _apply_with_state(
        totals, _update_players, PLAYER_CHANGE_SCHEMA.removesuffix(", sign int")
    )


def _apply_with_state(
    rows: DataFrame, update_fn: StateUpdateFn, output_schema: str
) -> DataFrame:
    """Apply `update_fn` per state key, derived from the id in the first column of `rows`."""
    ship_package(rows.sparkSession)
    columns = pd.Index(StructType.fromDDL(output_schema).names)

    def process_group(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        totals = pickle.loads(state.get[0]) if state.exists else {}
        input_rows = (row[:-1] for pdf in pdfs for row in pdf.to_numpy().tolist())
        output_rows = list(update_fn(totals, input_rows))
        state.update((pickle.dumps(totals),))
        if output_rows:
            yield pd.DataFrame(
                np.array(output_rows, dtype=object), columns=columns, dtype=object
            )

    keyed = rows.withColumn(
        "key", F.regexp_replace(rows.columns[0], r"[0-9]{1,2}\z", "")
    )
    grouped = keyed.groupBy("key")
    no_timeout = GroupStateTimeout.NoTimeout
    return grouped.applyInPandasWithState(
        process_group, output_schema, "totals binary", "append", no_timeout
    )


def _seats(moves: DataFrame) -> DataFrame:
    typed_moves = moves.where(F.isnotnull("game_id")).withColumns(
        {"bad": is_invalid_move(), **cast_numeric_fields()}
    )
    conditions = {"bad_rows": "bad", **GAME_PLAYER_CONDITIONS}
    counter_exprs = (
        f"if({condition}, 1L, 0L) AS {name}" for name, condition in conditions.items()
    )
    rows = typed_moves.selectExpr("game_id", "player_id", *counter_exprs)
    return rows.mapInArrow(
        _preaggregate_game_players,
        "game_id string, player_id string, counts array<int>",
    )


def _preaggregate_game_players(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column_names = batch.schema.names
        grouped = pa.table(batch).group_by(column_names[:2], use_threads=False)
        totals = grouped.aggregate([(name, "sum") for name in column_names[2:]])
        counts = np.column_stack([column.to_numpy() for column in totals.columns[2:]])
        count_arrays = pa.FixedSizeListArray.from_arrays(
            counts.ravel(), counts.shape[1]
        )
        count_arrays = count_arrays.cast(pa.list_(pa.int32()))
        yield from totals.select(column_names[:2]).append_column(
            "counts", count_arrays
        ).to_batches()


def _apply_game_updates(
    games: dict, rows: Iterator[tuple]
) -> Iterator[tuple[str, dict, int]]:
    """Apply `rows` to the state and yield each changed game's valid old (-1) and new (1) versions.

    `games` maps a game id to its per-player counters, or to None once it is permanently invalid.
    """
    previous_states = {}
    for game_id, player_id, counts in rows:
        bad_rows, *deltas = counts.tolist()
        player_counters = games.get(game_id, {})
        previous_states.setdefault(game_id, player_counters)
        if player_counters is not None:
            player_counters = {
                **player_counters,
                player_id: _add_elementwise(player_counters.get(player_id), deltas),
            }
            games[game_id] = (
                None
                if bad_rows or _count_players(player_counters) > PLAYERS_PER_GAME
                else player_counters
            )
    for game_id, previous in previous_states.items():
        for sign, player_counters in (
            ((-1, previous), (1, games[game_id])) if previous != games[game_id] else ()
        ):
            if player_counters and _count_players(player_counters) == PLAYERS_PER_GAME:
                yield game_id, player_counters, sign


def _count_players(player_counters: dict) -> int:
    return len(player_counters) - (None in player_counters)


def _preaggregate_players(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = {}
        for player_id, game_id, *outcomes, sign in zip(*batch.to_pydict().values()):
            # Prepend a sentinel byte to preserve leading zero bytes in the id.
            values = (1, int.from_bytes(b"\1" + game_id.encode()), *outcomes)
            totals[player_id] = _add_elementwise(
                totals.get(player_id), [sign * value for value in values]
            )
        serialized = pa.array(map(pickle.dumps, totals.values()), pa.binary())
        yield pa.record_batch(
            {"player_id": pa.array(totals.keys(), pa.string()), "totals": serialized}
        )


def _update_players(players: dict, rows: Iterator[tuple]) -> Iterator[tuple]:
    updated_ids = set()
    for player_id, totals in rows:
        players[player_id] = _add_elementwise(
            players.get(player_id), pickle.loads(totals)
        )
        updated_ids.add(player_id)
    for player_id in updated_ids:
        game_count, id_sum, *outcomes = players[player_id]
        game_id = (
            id_sum.to_bytes(id_sum.bit_length() // 8 + 1)[1:].decode()
            if game_count == 1
            else None
        )
        yield player_id, game_id, *outcomes


def _add_elementwise(totals: list[int] | None, deltas: list[int]) -> list[int]:
    return list(map(add, totals, deltas)) if totals else deltas
