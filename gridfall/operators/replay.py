"""Replay valid games on the grid without collecting or sorting their moves.

A game's first sixteen moves are bit-packed into a bigint, with one hex digit per move number and
one bit per column; results are packed the same way. Duplicate moves set the same bit. A missing
move leaves its digit 0 and conflicting moves set multiple bits, so a game is correctly numbered if
and only if every digit is 1, 2, 4 or 8.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.functions.board import (
    BOTTOM_ROW,
    CELL_COUNT,
    LEFT_COLUMN,
    format_board,
    column_cells,
    completing_cells,
    side_cells,
    drop_disc,
    has_winning_line,
    playable_cells,
)
from gridfall.functions.moves import IS_CONCLUDING, RESULT_CODE, cast_numeric_fields
from gridfall.functions.values import parse_expressions, alias_columns
from gridfall.operators.gate import GAME_KEY, validate_games_from_seats, aggregate_seats
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import with_columns_evaluated_once
from gridfall.schemas import QUALITY_FLAG_COLUMN, TIMESTAMP_COLUMN

_MOVES_PER_CHUNK = 4096


def aggregate_game_moves(staged_moves: DataFrame) -> DataFrame:
    """Return each valid game's players, `row_count`, `last_move` and first moves as a string.

    `moves` has one column digit per move, and `results` one 'w', 'd' or '-'. Each is null unless
    there is exactly one value per move and the two players alternate starting from move 1.
    """

    def pack_bits_sql(bit_offset: str) -> str:
        bit_position = f"4 * ((move_number - 1) % {CELL_COUNT}) + {bit_offset}"
        return (
            f"bit_or(if(move_number <= {CELL_COUNT}, shiftleft(1L, {bit_position}), 0))"
        )

    def unpack_bits_sql(bits: str, symbols: str) -> str:
        is_one_hot = f"trim(LEADING '1248' FROM hex({bits})) = ''"
        is_complete = f"length(hex({bits})) = least(last_move, {CELL_COUNT})"
        decoded = f"translate(reverse(hex({bits})), '1248', '{symbols}')"
        return f"if(orderly AND {is_one_hot} AND {is_complete}, {decoded}, NULL)"

    seat_aggs = parse_expressions(
        column_bits=pack_bits_sql("((grid_column - 1) & 3)"),
        result_bits=pack_bits_sql(RESULT_CODE),
        odd_moves="count_if(move_number % 2 = 1)",
        placed_moves="count_if(move_number > 0 AND grid_column > 0)",
        last_move="max(move_number)",
        finished_at=f"min(if({IS_CONCLUDING}, {TIMESTAMP_COLUMN}, NULL))",
    )
    game_aggs = parse_expressions(
        first_player="max(if(odd_moves > 0, player_id, NULL))",
        second_player="max(if(odd_moves = 0, player_id, NULL))",
        orderly="count(*) = 2 AND bool_or(odd_moves = row_count) AND bool_or(odd_moves = 0)"
        " AND bool_and(placed_moves = row_count)",
        column_bits="bit_or(column_bits)",
        result_bits="bit_or(result_bits)",
        last_move="max(last_move)",
        finished_at="min(finished_at)",
    )
    games = validate_games_from_seats(
        aggregate_seats(staged_moves, **seat_aggs), **game_aggs
    ).where(QUALITY_FLAG_COLUMN)
    return games.withColumns(
        parse_expressions(
            moves=unpack_bits_sql("column_bits", "1234"),
            results=unpack_bits_sql("result_bits", "--wd"),
        )
    )


def replay_games(staged_moves: DataFrame) -> DataFrame:
    """Return each valid game's `verdict`, `moves` as column digits and final `board` as text.

    The verdict is 'broken' if the moves don't form one alternating sequence, 'illegal' if a column
    overflows or play continues after a win, 'wrong_result' if a recorded result doesn't match the
    board, 'unfinished' if there is no win or draw yet, and 'legal' otherwise.
    """
    verdict = f"if(last_move > {CELL_COUNT} AND later_moves IS NULL, 'broken', verdict)"
    return (
        _replay_first_moves(staged_moves)
        .join(_get_overflow_moves(staged_moves), "game_id", "left")
        .withColumn("verdict", F.expr(verdict))
        .selectExpr(
            "game_id",
            "verdict",
            "if(verdict = 'broken', NULL, concat_ws('', moves, later_moves)) AS moves",
            f"if(verdict IN ('broken', 'illegal'), NULL, {format_board('final_board')}) AS board",
        )
    )


def legal_games(staged_moves: DataFrame) -> DataFrame:
    """Return the games whose replay matches their recorded result.

    `boards` holds the empty board followed by the board state after each of the `moves`.
    """
    return (
        _replay_first_moves(staged_moves)
        .where("verdict = 'legal'")
        .selectExpr(
            "game_id",
            "first_player",
            "second_player",
            "if(is_won, if(last_move % 2 = 1, first_player, second_player), NULL) AS winner",
            "if(is_won, if(last_move % 2 = 1, second_player, first_player), NULL) AS loser",
            "moves",
            "boards",
            "finished_at",
        )
    )


def explode_turns(games: DataFrame) -> DataFrame:
    """Explode legal games into one row per move, adding `player_id` and the prior board state.

    `last_column` and `own_last_column` were played one and two moves before `grid_column`.
    `winning` holds the `open` cells where the player would complete a line. If there are none,
    `threatened` holds the open cells where the opponent would.
    """

    def played_column_sql(moves_ago: int) -> str:
        column = f"CAST(substr(moves, move_number - {moves_ago}, 1) AS INT)"
        return f"if(move_number > {moves_ago}, {column}, NULL)"

    prior_boards = F.expr(
        "posexplode(slice(boards, 1, size(boards) - 1)) AS (moves_made, board)"
    )
    state_cols = parse_expressions(
        move_number="moves_made + 1",
        player_id="if(moves_made % 2 = 0, first_player, second_player)",
        own=side_cells("board", "moves_made % 2"),
        others=side_cells("board", "1 - moves_made % 2"),
        open=playable_cells("board"),
    )
    move_cols = parse_expressions(
        grid_column=played_column_sql(0),
        last_column=played_column_sql(1),
        own_last_column=played_column_sql(2),
        winning=f"open & {completing_cells('own')}",
    )
    threatened_cells = F.expr(
        f"if(winning = 0, open & {completing_cells('others')}, 0)"
    )
    moves = (
        games.select("*", prior_boards).withColumns(state_cols).withColumns(move_cols)
    )
    return moves.withColumn("threatened", threatened_cells).drop(
        "moves_made", "own", "others"
    )


def blunder_counts() -> list[Column]:
    """Return aggregates over `explode_turns`: win chances, threats, and missed wins and blocks."""
    played_column_mask = column_cells("grid_column")
    counts = parse_expressions(
        move_count="count(*)",
        win_chances="count_if(winning != 0)",
        wins_missed=f"count_if(winning != 0 AND (winning & {played_column_mask}) = 0)",
        threats_faced="count_if(threatened != 0)",
        blocks_missed=f"count_if(threatened != 0 AND (threatened & {played_column_mask}) = 0)",
    )
    return alias_columns(counts)


def _with_boards(games: DataFrame) -> DataFrame:
    """Add the `boards` array to games with bit-packed moves.

    Each move is a separate projection so Spark can use codegen; an array fold would be interpreted.
    Only the final array may be exposed, through `with_columns_evaluated_once`: a predicate pushed
    down through the sixteen projections would grow fivefold at each one.
    """
    input_cols = games.columns
    board_cols = [f"board_{number}" for number in range(CELL_COUNT + 1)]
    query = f"SELECT *, 0L AS {board_cols[0]} FROM {{games}}"
    for move_index, (previous_board, next_board) in enumerate(pairwise(board_cols)):
        column_mask = f"((shiftright(column_bits, {4 * move_index}) & {BOTTOM_ROW}) * {LEFT_COLUMN})"
        query = f"SELECT *, {drop_disc(previous_board, column_mask, move_index % 2)} AS {next_board} FROM ({query})"
    board_history = F.expr(
        f"slice(array({', '.join(board_cols)}), 1, least(last_move, {CELL_COUNT}) + 1)"
    )
    replayed_games = games.sparkSession.sql(query, games=games)
    return with_columns_evaluated_once(replayed_games, boards=board_history).selectExpr(
        *input_cols, "boards"
    )


def _replay_first_moves(staged_moves: DataFrame) -> DataFrame:
    """Compute each game's `verdict` from its first sixteen moves.

    A winning line is never removed, so the last two boards show whether play continued after a win.
    """
    expected_result = f"if(is_won, 'w', if(last_move = {CELL_COUNT}, 'd', '-'))"
    verdict = f"""
        CASE
            WHEN moves IS NULL OR results IS NULL THEN 'broken'
            WHEN bit_count(final_board) < last_move OR was_won THEN 'illegal'
            WHEN results != lpad({expected_result}, length(moves), '-') THEN 'wrong_result'
            WHEN {expected_result} = '-' THEN 'unfinished'
            ELSE 'legal'
        END
    """
    last_two_boards = parse_expressions(
        final_board="try_element_at(boards, -1)",
        previous_board="try_element_at(boards, -2)",
    )
    win_flags = parse_expressions(
        is_won=has_winning_line("final_board"),
        was_won=has_winning_line("previous_board"),
    )
    games = (
        _with_boards(aggregate_game_moves(staged_moves))
        .withColumns(last_two_boards)
        .withColumns(win_flags)
    )
    return with_columns_evaluated_once(games, verdict=F.expr(verdict))


def _get_overflow_moves(staged_moves: DataFrame) -> DataFrame:
    """Return columns played beyond grid capacity, for games that number those moves correctly."""
    overflow_moves = (
        staged_moves.withColumns(cast_numeric_fields())
        .where(F.col("move_number") > CELL_COUNT)
        .select("game_id", "move_number", "grid_column", "result")
        .distinct()
    )
    expected_count = F.max("move_number") - CELL_COUNT
    is_sequential = (F.count("*") == expected_count) & (
        F.count_distinct("move_number") == expected_count
    )
    sequential_games = (
        overflow_moves.groupBy("game_id")
        .agg(is_sequential.alias("once_each"))
        .where("once_each")
    )

    def concat_ordered(order_col: str, value_col: str) -> Column:
        sorted_structs = f"sort_array(collect_list(struct({order_col}, CAST({value_col} AS STRING) AS text)))"
        return F.expr(f"array_join({sorted_structs}.text, '') AS later_moves")

    return (
        lookup_join(overflow_moves, sequential_games, GAME_KEY, "semi")
        .groupBy("game_id", F.expr(f"move_number DIV {_MOVES_PER_CHUNK} AS piece"))
        .agg(concat_ordered("move_number", "grid_column"))
        .groupBy("game_id")
        .agg(concat_ordered("piece", "later_moves"))
    )
