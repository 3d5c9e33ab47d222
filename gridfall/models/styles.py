"""Cluster players into playing styles based on their disc placement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.board import COLUMNS
from gridfall.operators.lineage import save_with_metrics
from gridfall.operators.replay import explode_turns
from gridfall.plans.boards import read_legal_games
from gridfall.registry import job


def style_shares(turns: DataFrame, min_moves: int = 30) -> DataFrame:
    """Compute each player's share of moves in each column and on top of either side's last disc.

    Expects the output of `explode_turns`. Players with fewer than `min_moves` moves are dropped.
    """
    target_columns = {
        **{f"share_{column}": F.lit(column) for column in COLUMNS},
        "stack_share": F.col("own_last_column"),
        "cover_share": F.col("last_column"),
    }
    share_exprs = (
        (F.count_if(F.col("grid_column") == target) / F.count("*")).alias(name)
        for name, target in target_columns.items()
    )
    players = turns.groupBy("player_id").agg(
        *share_exprs, F.count("*").alias("move_count")
    )
    return players.where(F.col("move_count") >= min_moves).drop("move_count")


def cluster_styles(
    shares: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a `style_id` by running k-means on all columns except `player_id`."""
    shares, metrics = save_with_metrics(shares, "shares", count=F.count("*"))
    if not metrics["count"]:
        return shares.withColumn("style_id", F.lit(0))
    feature_cols = shares.drop("player_id").columns
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(shares)
    model = KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="style_id").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


@job
def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players with at least 30 legal moves into five playing styles."""
    return cluster_styles(
        style_shares(explode_turns(read_legal_games(spark, data_dir)))
    )
