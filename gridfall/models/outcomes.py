"""Predict the first player's win probability from both players' form and the opening column."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.board import COLUMNS
from gridfall.functions.clock import timestamp_ntz_literal
from gridfall.models.logistic import DEFAULT_CUTOFF, LogisticModel
from gridfall.operators.facts import appearances
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.plans.games import read_game_facts
from gridfall.registry import job

# Pseudo-count of games used to smooth each player's form towards the average.
PRIOR_GAMES = 8

_SIDES = {"first": 1, "second": -1}
_FEATURES = (
    *(f"{side}_{feature}" for side in _SIDES for feature in ("form", "experience")),
    *(f"opens_{column}" for column in COLUMNS),
)


def forecast_games(games: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on game facts before `cutoff` and predict `win_probability` for the remaining games."""
    label = F.col("first_player_won")
    is_train = F.col("finished_at") < timestamp_ntz_literal(cutoff)
    games, metrics = save_with_metrics(
        games.withColumn(
            "first_player_won", F.col("winner").eqNullSafe(F.col("first_player"))
        ),
        "games",
        usual=F.avg(F.when(is_train, label.cast("double"))),
    )
    train_df = games.where(is_train).withColumn(
        "surprise", label.cast("double") - F.lit(metrics["usual"])
    )
    player_residual = F.when(F.col("opened"), F.col("surprise")).otherwise(
        -F.col("surprise")
    )
    player_stats = save_table(
        appearances(train_df)
        .groupBy("player_id")
        .agg(F.count("*").alias("games"), F.sum(player_residual).alias("surprises")),
        "records",
    )
    model = LogisticModel.fit(
        _add_features(train_df, player_stats, True), _FEATURES, "first_player_won"
    )
    return _add_features(games.where(~is_train), player_stats, False).select(
        "game_id", label, model.probability().alias("win_probability")
    )


def _add_features(
    games: DataFrame, player_stats: DataFrame, leave_one_out: bool
) -> DataFrame:
    """Add features. Set `leave_one_out` for games in `player_stats` to avoid target leakage."""
    for side, sign in _SIDES.items():
        game_count = F.coalesce("games", F.lit(0))
        residual_sum = F.coalesce("surprises", F.lit(0.0))
        if leave_one_out:
            game_count = game_count - 1
            residual_sum = residual_sum - sign * F.col("surprise")
        join_key = f"{side}_player"
        games = (
            lookup_join(
                games,
                player_stats.withColumnRenamed("player_id", join_key),
                [join_key],
                "left",
            )
            .withColumn(f"{side}_form", residual_sum / (game_count + PRIOR_GAMES))
            .withColumn(f"{side}_experience", F.log1p(game_count))
            .drop("games", "surprises")
        )
    return games.withColumns(
        {f"opens_{c}": F.col("initial_column").eqNullSafe(c) for c in COLUMNS}
    )


@job
def predict_game_outcome(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual outcomes for games finished at or after `cutoff`."""
    return forecast_games(read_game_facts(spark, data_dir), cutoff)
