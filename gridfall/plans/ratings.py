"""Elo, Bradley-Terry and PageRank ratings, iterated over results aggregated by player pair."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.clock import truncate_to_week
from gridfall.functions.values import parse_expressions, alias_columns, sums
from gridfall.operators.facts import appearances
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import IterationState, save_with_metrics
from gridfall.operators.links import cached_links
from gridfall.operators.stored import BatchTable
from gridfall.plans.games import read_game_facts
from gridfall.registry import job
from gridfall.session import bind_to_session
from gridfall.storage import WorkFolder

# Elo parameters: the initial rating, the rating difference that gives 10:1 odds of winning, and the
# maximum rating change per game (K-factor) and per week.
ELO_START = 1500.0
ELO_SCALE = 400.0
ELO_GAME_LIMIT = 32.0
ELO_WEEK_LIMIT = 700.0

# Number of iterations to chain before materializing the result.
STEPS_PER_JOB = 5


def compute_elo_history(games: DataFrame) -> DataFrame:
    """Compute each player's Elo rating at the end of every week in which they played.

    All games in a week use the ratings from the start of that week, so they can be processed in
    parallel.
    """
    results = (
        appearances(games)
        .groupBy(
            truncate_to_week(F.col("finished_at")).alias("week_start"),
            "player_id",
            "opponent",
        )
        .agg(F.count("*").alias("game_count"), *sums("points"))
        .sortWithinPartitions("week_start")
    )
    results, metrics = save_with_metrics(
        results, "weekly_results", weeks=F.collect_set("week_start")
    )
    history_table = BatchTable(
        games.sparkSession,
        WorkFolder(games.sparkSession, "standings").path,
        "player_id string, week_start date, game_count bigint, rating double",
    )

    player_elo, opponent_elo = (
        F.coalesce(name, F.lit(ELO_START)) for name in ("rating", "other_rating")
    )
    residual = F.col("points") - F.col("game_count") / (
        1 + F.pow(10.0, (opponent_elo - player_elo) / ELO_SCALE)
    )
    rating_delta = F.least(
        F.lit(ELO_GAME_LIMIT), ELO_WEEK_LIMIT / F.sum("game_count")
    ) * F.sum("surprise")
    new_rating = F.coalesce(F.max("rating"), F.lit(ELO_START)) + F.coalesce(
        rating_delta, F.lit(0.0)
    )
    weekly_aggregates = (
        F.max("week_start").alias("week_start"),
        *sums("game_count"),
        new_rating.alias("rating"),
    )

    ratings = history_table.read().select("player_id", "rating")
    for batch_id, week in enumerate(sorted(metrics["weeks"])):
        week_results = results.where(F.col("week_start") == week)
        week_results = lookup_join(
            week_results, ratings.toDF("opponent", "other_rating"), ["opponent"], "left"
        )
        week_results = lookup_join(
            week_results, ratings, ["player_id"], "left"
        ).withColumn("surprise", residual)
        by_player = week_results.unionByName(ratings, allowMissingColumns=True).groupBy(
            "player_id"
        )
        ratings = history_table.write(
            batch_id, by_player.agg(*weekly_aggregates)
        ).select("player_id", "rating")
    return history_table.read().where(F.isnotnull("week_start"))


def compute_bradley_terry(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each player's Bradley-Terry `strength`: s beats t with probability s / (s + t).

    Uses the minorization-maximization algorithm of Hunter (2004). A prior of one win and one loss
    against strength 1 keeps the estimates for unbeaten and winless players finite and nonzero.
    """
    results = _group_by_opponent(games).agg(
        F.count("*").alias("meetings"), *sums("points")
    )
    denominator = F.expr("2 / (max(own) + 1) + sum(meetings / (own + strength))")
    aggregates = (
        F.sum("meetings").alias("game_count"),
        *sums("points"),
        ((F.sum("points") + 1) / denominator).alias("strength"),
    )
    state = IterationState("strengths")
    with cached_links(results) as graph:
        players, own_strength = graph.nodes().withColumn(
            "strength", F.lit(1.0)
        ), graph.own("strength")
        for remaining in reversed(range(iterations)):
            messages = graph.send(players.select("node", "strength")).withColumn(
                "own", own_strength
            )
            players = messages.groupBy("node").agg(*aggregates)
            if remaining % STEPS_PER_JOB == 0:
                players, _ = state.advance(players)
    return bind_to_session(games.sparkSession, players).withColumnRenamed(
        "node", "player_id"
    )


def compute_pagerank(
    games: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, with each score accurate to within `tolerance`.

    Each player receives a uniform `base` plus damped contributions from the players they beat. The
    rank of dangling nodes (unbeaten players) is redistributed through the base, whose magnitude
    only scales the solution.

    For the convergence check, any score vector is the exact solution for an implied base per
    player. Scores are monotonic in the bases, so once the implied bases agree within the
    tolerance, the normalized scores are also within the tolerance of the exact ones.
    """
    results = _group_by_opponent(games).agg(
        F.count_if("won").alias("wins"), F.count_if("lost").alias("defeats")
    )
    update_exprs = parse_expressions(
        base="max(base)",
        losses="max(if(is_loop, losses, NULL))",
        previous="max(if(is_loop, score, NULL))",
        score=f"max(base) + {damping}D * sum(if(is_loop, 0, score * wins / losses))",
    )
    metric_exprs = parse_expressions(
        least_implied="min(base + previous - score)",
        greatest_implied="max(base + previous - score)",
        total="sum(previous)",
        next_base=f"avg(score * if(losses = 0, 1, 1 - {damping}D))",
    )
    state = IterationState("scores")
    aggregates = alias_columns(update_exprs)
    with cached_links(results) as graph:
        losses = (
            graph.send(graph.nodes())
            .groupBy("node")
            .agg(F.sum("defeats").alias("losses"))
        )
        players = losses.selectExpr("*", "1D AS base", "1D AS score")
        while True:
            for _ in range(STEPS_PER_JOB):
                contributions = graph.send(players).where("is_loop OR wins > 0")
                players = contributions.groupBy("node").agg(*aggregates)
            players, metrics = state.advance(players, **metric_exprs)
            min_base, max_base = metrics["least_implied"], metrics["greatest_implied"]
            if min_base is None or max_base <= min_base * (1 + tolerance):
                break
            players = players.withColumn("base", F.lit(metrics["next_base"]))
    score = F.col("previous") / F.lit(metrics["total"])
    return (
        bind_to_session(games.sparkSession, players)
        .select("node", score)
        .toDF("player_id", "score")
    )


def _group_by_opponent(games: DataFrame) -> GroupedData:
    """Group appearances by opponent (`source`) and player (`target`)."""
    edge_keys = (F.col("opponent").alias("source"), F.col("player_id").alias("target"))
    return appearances(games).groupBy(*edge_keys)


@job
def weekly_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's weekly Elo rating history."""
    return compute_elo_history(read_game_facts(spark, data_dir))


@job
def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player strength jointly from all results, adjusting for opponent strength."""
    return compute_bradley_terry(read_game_facts(spark, data_dir))


@job
def victory_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank on the loser-to-winner graph. The scores sum to 1."""
    return compute_pagerank(read_game_facts(spark, data_dir))
