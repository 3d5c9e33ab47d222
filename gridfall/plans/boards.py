"""Gameplay reports: openings, positions, blunders and scripted games."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.functions.board import (
    CELL_COUNT,
    COLUMNS,
    format_board,
    has_winning_line,
    mirror_board,
)
from gridfall.functions.values import parse_expressions, alias_columns, sums
from gridfall.operators.facts import OUTCOME_COUNTS, outcome_counts
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_table
from gridfall.operators.replay import (
    blunder_counts,
    legal_games,
    replay_games,
    explode_turns,
)
from gridfall.registry import job
from gridfall.session import create_non_adaptive_session, bind_to_session
from gridfall.sources.tables import read_table

# The grid has fewer than 200,000 reachable boards, regardless of the number of games.
_BOARD_PARTITIONS = 4


def build_opening_book(games: DataFrame, max_depth: int = 6) -> DataFrame:
    """Count outcomes per opening sequence, ranked by popularity among those with the same prefix."""
    depth = F.col("depth")
    prefix_window = Window.partitionBy(F.left("opening", depth - 1))
    popularity_rank = F.row_number().over(
        prefix_window.orderBy(F.desc("game_count"), "opening")
    )
    return (
        games.groupBy(F.substring("moves", 1, max_depth).alias("line"))
        .agg(*outcome_counts())
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.length("line"))))
        .groupBy(F.left("line", depth).alias("opening"), depth)
        .agg(*sums(*OUTCOME_COUNTS))
        .withColumn("popularity_rank", popularity_rank)
    )


def aggregate_position_outcomes(games: DataFrame) -> DataFrame:
    """Count game outcomes for each board reached, treating mirror images as the same board."""
    return (
        games.withColumn("board", F.explode(F.slice("boards", 2, CELL_COUNT)))
        .groupBy(F.expr(f"least(board, {mirror_board('board')}) AS board"))
        .agg(*outcome_counts())
        .withColumn("mirrored", F.expr(mirror_board("board")))
        .selectExpr(
            f"least({format_board('board')}, {format_board('mirrored')}) AS board",
            "bit_count(board) AS disc_count",
            *OUTCOME_COUNTS,
        )
    )


def compute_minimax_values(games: DataFrame) -> DataFrame:
    """Compute the minimax value and best column of each played board, using only observed moves.

    Games are first reduced to distinct boards, each with its parent board, if any, for each column
    played. Values are then propagated from child to parent one disc count at a time, starting from
    the full grid. This takes one aggregation per disc and no joins.

    `choice` is a two-digit code whose minimum is the best move for the side to move. The tens digit
    is 0, 1 or 2 for a win, draw or loss. The units digit is the column, or 0 for a terminal board.
    """
    last_move_sql = "if(discs > 0, CAST(substr(moves, discs, 1) AS INT), NULL)"
    parent_aggs = {
        f"parent_{column}": f"max(if({last_move_sql} = {column}, get(boards, discs - 1), NULL))"
        for column in COLUMNS
    }
    terminal_choice_sql = f"if({has_winning_line('board')}, 20, if(bit_count(board) = {CELL_COUNT}, 10, NULL))"
    boards = save_table(
        games.selectExpr("moves", "boards", "posexplode(boards) AS (discs, board)")
        .groupBy("board")
        .agg(*alias_columns(parse_expressions(**parent_aggs)))
        .selectExpr("*", f"{terminal_choice_sql} AS choice", "0L AS known_moves"),
        "boards",
    )

    parent_columns_sql = ", ".join(
        f"max(if(receiver = board, {name}, NULL)) AS {name}" for name in parent_aggs
    )
    parent_updates_sql = ", ".join(
        f"if(bit_count(board) = due, parent_{column}, NULL),"
        f" 20 - choice + choice % 10 + {column}, 1L"
        for column in COLUMNS
    )
    query = f"(SELECT *, {CELL_COUNT} AS due FROM {{boards}})"
    for _ in range(CELL_COUNT):
        query = f"""(
            SELECT receiver AS board, {parent_columns_sql}, max(due) - 1 AS due,
                min(offer) AS choice, sum(moves) AS known_moves
            FROM {query}
            LATERAL VIEW stack({1 + len(COLUMNS)}, board, choice, known_moves, {parent_updates_sql})
                AS receiver, offer, moves
            WHERE receiver IS NOT NULL
            GROUP BY receiver
        )"""
    spark = games.sparkSession
    board_values = spark.sql(query, boards=boards).selectExpr(
        f"{format_board('board')} AS board",
        "CAST(known_moves AS INT) AS known_moves",
        "CAST(1 - choice DIV 10 AS INT) * if(bit_count(board) % 2 = 0, 1, -1) AS board_value",
        "nullif(choice % 10, 0) AS best_column",
    )
    board_values = bind_to_session(
        create_non_adaptive_session(spark, _BOARD_PARTITIONS), board_values
    )
    return bind_to_session(spark, save_table(board_values, "position_values"))


def find_repeated_win_sequences(games: DataFrame, min_games: int = 3) -> DataFrame:
    """Find move sequences with which one player beat another at least `min_games` times."""
    pair_key = ["winner", "loser"]
    sequence_counts = save_table(
        games.where(F.isnotnull("winner"))
        .groupBy(*pair_key, "moves")
        .agg(
            F.count("*").alias("game_count"),
            F.min("finished_at").alias("first_at"),
            F.max("finished_at").alias("last_at"),
        ),
        "scripts",
    )
    pair_wins = sequence_counts.groupBy(*pair_key).agg(
        F.sum("game_count").alias("pair_wins")
    )
    repeated = sequence_counts.where(F.col("game_count") >= min_games)
    return lookup_join(
        repeated, pair_wins.where(F.col("pair_wins") >= min_games), pair_key
    ).select(*pair_key, "moves", "game_count", "pair_wins", "first_at", "last_at")


def read_legal_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return legal_games(read_table(spark, data_dir, "game_moves"))


@job
def replay_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every valid game to check that its moves are legal and its recorded result is correct."""
    return replay_games(read_table(spark, data_dir, "game_moves"))


@job
def opening_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes and popularity of every played opening of up to six moves."""
    return build_opening_book(read_legal_games(spark, data_dir))


@job
def position_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a position database of game outcomes per board, regardless of move order."""
    return aggregate_position_outcomes(read_legal_games(spark, data_dir))


@job
def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best known move for each played board; a value of 1 means the first player wins."""
    return compute_minimax_values(read_legal_games(spark, data_dir))


@job
def missed_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed immediate wins and unblocked threats per player."""
    return (
        explode_turns(read_legal_games(spark, data_dir))
        .groupBy("player_id")
        .agg(*blunder_counts())
    )


@job
def repeated_game_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect win trading: pairs of players who repeatedly play the same winning move sequence."""
    return find_repeated_win_sequences(read_legal_games(spark, data_dir))
