"""Recommend new opponents of similar strength who play at the same time of day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.operators.facts import appearances, build_game_facts, pairings
from gridfall.operators.graph import symmetrize_edges
from gridfall.operators.lineage import save_table
from gridfall.operators.ranking import with_distributed_row_number
from gridfall.operators.repeat import repeat_rows
from gridfall.plans.ratings import compute_bradley_terry
from gridfall.plans.reporting import read_profiles
from gridfall.registry import job
from gridfall.sources.tables import read_table

# Six-hour buckets, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def most_active_day_parts(games: DataFrame) -> DataFrame:
    """Return the `day_part` in which each player finishes the most games; ties go to the latest."""
    bucket = F.floor(F.hour("finished_at") * len(DAY_PARTS) / 24)
    bucket_counts = (
        F.struct(F.count_if(bucket == index), F.lit(index), F.lit(name).alias("name"))
        for index, name in enumerate(DAY_PARTS)
    )
    most_active = F.greatest(*bucket_counts)["name"].alias("day_part")
    return appearances(games).groupBy("player_id").agg(most_active)


def recommend_new_opponents(
    players: DataFrame, past_pairings: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return each player's `top_k` new opponents with the same `day_part` and closest `strength`.

    Players are ranked by strength within each day part. For a player with m past opponents, the
    nearest new opponents lie within m + `top_k` ranks on either side. The search is therefore
    exact, and scales with the number of players and past pairings rather than all possible pairs.
    """
    ranked = with_distributed_row_number(
        players, "day_part", ["strength", "player_id"], "place"
    )
    opponents = ranked.selectExpr(
        "day_part",
        "place AS other_place",
        "player_id AS opponent_id",
        "strength AS other_strength",
    )
    opponent_counts = past_pairings.groupBy("player_id").agg(
        F.count("*").alias("acquaintances")
    )
    radius = F.coalesce("acquaintances", F.lit(0)) + top_k
    candidates = (
        ranked.join(opponent_counts, "player_id", "left")
        .withColumns({"first_place": F.col("place") - radius, "copies": 2 * radius + 1})
        .transform(repeat_rows, "player_id")
        .withColumn("other_place", F.col("first_place") + F.col("copy_index"))
    )
    strength = F.col("strength")
    opponent_strength = F.col("other_strength")
    similarity_window = Window.partitionBy("player_id").orderBy(
        F.greatest(strength / opponent_strength, opponent_strength / strength),
        F.abs(F.col("other_place") - F.col("place")),
        "other_place",
    )
    return (
        candidates.join(opponents, ["day_part", "other_place"])
        .where(F.col("player_id") != F.col("opponent_id"))
        .join(past_pairings, ["player_id", "opponent_id"], "anti")
        .withColumn("suggestion_rank", F.row_number().over(similarity_window))
        .where(F.col("suggestion_rank") <= top_k)
        .withColumn("win_probability", strength / (strength + opponent_strength))
        .select(
            "player_id", "suggestion_rank", "opponent_id", "day_part", "win_probability"
        )
    )


@job
def recommend_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new opponents per player, among those with a profile and a finished game."""
    moves = read_table(spark, data_dir, "game_moves")
    games = save_table(build_game_facts(moves), "finished_games")
    past_pairings = symmetrize_edges(
        pairings(moves).toDF("source", "target", "game_count").drop("game_count")
    )
    registered = read_profiles(spark, data_dir).select("player_id").distinct()
    players = compute_bradley_terry(games).select("player_id", "strength")
    players = players.join(most_active_day_parts(games), "player_id").join(
        registered, "player_id"
    )
    return recommend_new_opponents(
        players, save_table(past_pairings.toDF("player_id", "opponent_id"), "met")
    )
