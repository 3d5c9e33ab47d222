"""Predict player retention from the recency and volume of past activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.models.logistic import DEFAULT_CUTOFF, LogisticModel
from gridfall.operators.facts import daily_seats
from gridfall.operators.lineage import save_with_metrics
from gridfall.registry import job
from gridfall.sources.tables import read_table

HORIZON = timedelta(weeks=3)

_FEATURES = ("games", "moves", "absence", "tenure")


def forecast_returns(activity: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing player's `return_probability` as of the start of the `cutoff` date.

    Training features are computed as of `HORIZON` before the cutoff, or the midpoint of the
    history if that is later. The label is whether the player returned before the cutoff.
    """
    activity, metrics = save_with_metrics(
        activity.where(F.isnotnull("player_id")), "seats", first=F.min("day")
    )
    train_cutoff = cutoff - min(HORIZON, (cutoff - (metrics["first"] or cutoff)) / 2)
    train_df = _build_features(activity.where(F.col("day") < cutoff), train_cutoff)
    probability = LogisticModel.fit(train_df, _FEATURES, "came_back").probability()
    return _build_features(activity, cutoff).select(
        "player_id",
        "games_before",
        "came_back",
        probability.alias("return_probability"),
    )


def _build_features(activity: DataFrame, as_of_date: date) -> DataFrame:
    """Build player features from days before `as_of_date` and label whether they played since."""
    is_history = F.col("day") < as_of_date
    days_ago = F.when(is_history, F.datediff(F.lit(as_of_date), "day"))
    game_count = F.count_distinct(F.when(is_history, F.col("game_id")))
    return (
        activity.groupBy("player_id")
        .agg(
            game_count.alias("games_before"),
            F.bool_or(~is_history).alias("came_back"),
            F.log1p(game_count).alias("games"),
            F.log1p(F.sum(F.when(is_history, F.col("move_count")))).alias("moves"),
            F.log1p(F.min(days_ago)).alias("absence"),
            F.log1p(F.max(days_ago)).alias("tenure"),
        )
        .where(F.col("games_before") > 0)
    )


@job
def predict_player_return(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF.date()
) -> DataFrame:
    """Predict who will return on or after `cutoff`, so mailings can target likely churners."""
    return forecast_returns(
        daily_seats(read_table(spark, data_dir, "game_moves")), cutoff
    )
