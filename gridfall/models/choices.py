"""Predict the column a player chooses next from board tactics and the player's habits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.board import COLUMNS, column_cells
from gridfall.functions.clock import timestamp_ntz_literal
from gridfall.functions.values import parse_expressions, alias_columns
from gridfall.models.logistic import DEFAULT_CUTOFF
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.operators.replay import explode_turns
from gridfall.plans.boards import read_legal_games
from gridfall.registry import job

# Pseudo-count of turns used to smooth each player's habit rates towards the global rates.
PRIOR_TURNS = 8

# Maps each habit to SQL for the bitmask of cells it favours on a given turn.
HABITS = {
    "winning": "winning",
    "blocking": "threatened",
    "stacking": f"coalesce({column_cells('own_last_column')}, 0)",
    "covering": f"coalesce({column_cells('last_column')}, 0)",
    **{f"column_{column}": column_cells(column) for column in COLUMNS},
}
_TACTICAL_HABITS = ("winning", "blocking")


def forecast_columns(games: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on legal games finished before `cutoff` and predict every move of the remaining games.

    A habit's weight is the log odds ratio of the player following it versus a uniformly random
    move doing so. As in naive Bayes, a column's score is the sum of the weights of the habits that
    favour it, so training needs only one aggregation per player.
    """
    is_train = F.col("finished_at") < timestamp_ntz_literal(cutoff)
    games = save_table(games, "legal_games")
    agg_exprs = {
        name: sql for habit in HABITS for name, sql in _habit_aggregates(habit).items()
    }
    player_stats, totals = save_with_metrics(
        explode_turns(games.where(is_train))
        .groupBy("player_id")
        .agg(*alias_columns(parse_expressions(**agg_exprs))),
        "habits",
        **{name: F.coalesce(F.sum(name), F.lit(0)) for name in agg_exprs},
    )
    player_weights = player_stats.selectExpr(
        "player_id",
        *(
            f"float({_habit_weight_sql(habit, totals, True)}) AS for_{habit}"
            for habit in HABITS
        ),
    )
    weight_exprs = {
        f"for_{h}": f"coalesce(for_{h}, {_habit_weight_sql(h, totals, False)})"
        for h in HABITS
    }
    prediction_sql = f"greatest({', '.join(map(_scored_column_sql, COLUMNS))}).column AS predicted_column"
    return (
        lookup_join(
            explode_turns(games.where(~is_train)), player_weights, ["player_id"], "left"
        )
        .withColumns(parse_expressions(**weight_exprs))
        .selectExpr("game_id", "move_number", "grid_column", prediction_sql)
    )


def _habit_aggregates(habit: str) -> dict[str, str]:
    """Build SQL aggregates for a habit: eligible turns, observed matches and chance matches.

    Non-tactical habits exclude turns with a win or a threat, as forced moves show no preference.
    """
    cells = f"(open & {HABITS[habit]})"
    unforced_condition = (
        "" if habit in _TACTICAL_HABITS else " AND (winning | threatened) = 0"
    )
    filter_sql = f"FILTER (WHERE {cells} NOT IN (0, open){unforced_condition})"
    return {
        f"turns_{habit}": f"count(*) {filter_sql}",
        f"real_{habit}": f"sum(bit_count({cells} & {column_cells('grid_column')})) {filter_sql}",
        f"blind_{habit}": f"sum(bit_count({cells}) / bit_count(open)) {filter_sql}",
    }


def _habit_weight_sql(habit: str, totals: dict[str, float], per_player: bool) -> str:
    """Build SQL for a habit's per-player weight, or its global fallback for unseen players."""

    def build_odds_sql(metric: str) -> str:
        rate = global_rate = (
            f"{(totals[f'{metric}_{habit}'] + 1) / (totals[f'turns_{habit}'] + 2)}D"
        )
        if per_player:
            smoothed_count = (
                f"coalesce({metric}_{habit}, 0) + {PRIOR_TURNS} * {global_rate}"
            )
            rate = f"({smoothed_count}) / (turns_{habit} + {PRIOR_TURNS})"
        return f"({rate} / (1 - {rate}))"

    return f"round(ln({build_odds_sql('real')} / {build_odds_sql('blind')}), 4)"


def _scored_column_sql(column: int) -> str:
    """Build SQL for a (score, column) struct that is null if the board column is full."""
    cells = column_cells(column)
    score = " + ".join(
        f"if(({HABITS[habit]} & {cells}) != 0, for_{habit}, 0)" for habit in HABITS
    )
    return (
        f"if((open & {cells}) != 0, struct({score} AS score, {column} AS column), NULL)"
    )


@job
def predict_next_column(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual columns for each move in games finished at or after `cutoff`."""
    return forecast_columns(read_legal_games(spark, data_dir), cutoff)
