"""Bot detection: score players on fast moves, consistent timing and low blunder rates."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.operators.lineage import save_with_metrics
from gridfall.operators.replay import blunder_counts, legal_games, explode_turns
from gridfall.plans.estimates import think_times
from gridfall.registry import job
from gridfall.schemas import MOVE_FIELDS, TIMESTAMP_COLUMN
from gridfall.sources.tables import read_table

# Number of moves at which a signal gets half weight and starts contributing to the baseline.
MIN_EVIDENCE = 5
SUSPICIOUS_SCORE = 3.0

_QUARTILES = [0.25, 0.5, 0.75]
# Interquartile range of the standard normal distribution.
_STANDARD_NORMAL_IQR = 1.349


def score_automation(move_times: DataFrame, turns: DataFrame) -> DataFrame:
    """Compute `machine_score` and its inputs for each player in `think_times` or `explode_turns`.

    Few accounts are ever reviewed, so players are compared with a population baseline on three
    signals: median think time, think time spread, and blunder rate on critical moves (those with
    a win available or a threat to block). Baselines use quartiles, which are robust to a minority
    of bots. Signals are weighted by sample size and combined into a score measured in standard
    deviations.
    """
    q1, median, q3 = (
        F.percentile_approx("micros", _QUARTILES, 200)[i] for i in range(3)
    )
    timing_stats = (
        move_times.where(F.isnotnull("player_id"))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("timed_moves"),
            median.alias("median_think_micros"),
            (F.log1p(q3) - F.log1p(q1)).alias("think_spread"),
        )
    )
    blunder_stats = (
        turns.groupBy("player_id")
        .agg(*blunder_counts())
        .selectExpr(
            "player_id",
            "win_chances + threats_faced AS critical_moves",
            "wins_missed + blocks_missed AS blunders",
        )
    )
    players = timing_stats.join(blunder_stats, "player_id", "full")
    players = players.fillna(0, ["timed_moves", "critical_moves", "blunders"])

    signals = {
        "slowness": (F.log1p("median_think_micros"), F.col("timed_moves")),
        "unevenness": (
            F.col("think_spread"),
            F.greatest(F.col("timed_moves") - 2, F.lit(0)),
        ),
        "sloppiness": (
            F.try_divide("blunders", "critical_moves"),
            F.col("critical_moves"),
        ),
    }
    baselines = {
        name: F.percentile_approx(
            F.when(sample_size >= MIN_EVIDENCE, value), _QUARTILES
        )
        for name, (value, sample_size) in signals.items()
    }
    players, baselines = save_with_metrics(players, "signals", **baselines)
    signal_scores = [
        _deviations_below_norm(*signals[name], baselines[name]) for name in signals
    ]
    score = sum(signal_scores) / math.sqrt(len(signal_scores))
    return players.withColumns(
        {"machine_score": score, "is_suspect": score >= SUSPICIOUS_SCORE}
    )


def _deviations_below_norm(
    value: Column, sample_size: Column, quartiles: list[float] | None
) -> Column:
    """Return the negated robust z-score weighted by sample size, or 0 if it is undefined."""
    if not quartiles or quartiles[0] == quartiles[2]:
        return F.lit(0.0)
    stddev = (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR
    weight = sample_size / (sample_size + MIN_EVIDENCE)
    return F.coalesce(weight * (quartiles[1] - value) / stddev, F.lit(0.0))


@job
def detect_automated_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by the timing of their live moves and their blunders in all legal games."""
    messages = read_table(spark, data_dir, "live_moves")
    sources = {
        "staged/": read_table(spark, data_dir, "game_moves"),
        "live/": messages.select(
            *MOVE_FIELDS, F.col("received_at").alias(TIMESTAMP_COLUMN)
        ),
    }
    # The two sources assign game IDs independently, so prefix them to avoid collisions.
    staged, live = (
        moves.withColumn("game_id", F.concat(F.lit(prefix), "game_id"))
        for prefix, moves in sources.items()
    )
    return score_automation(
        think_times(messages), explode_turns(legal_games(staged.unionByName(live)))
    )
