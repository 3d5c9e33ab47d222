"""Test that models beat their baselines on held-out data without leaking it into training."""

from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridfall.functions.clock import timestamp_ntz_literal
from gridfall.models import automation, choices, matchmaking, outcomes, returns, styles
from gridfall.models.logistic import DEFAULT_CUTOFF, LogisticModel
from gridfall.operators.facts import daily_seats
from gridfall.plans.boards import read_legal_games
from gridfall.plans.games import read_game_facts
from gridfall.sources.tables import read_table
from tests.compare import query
from tests.feeds import NOON, make_df, game, collect_sorted, write_feeds
from tests.odd_feeds import play_random_game

BEFORE_CUTOFF_FILTER = f"finished_at < '{DEFAULT_CUTOFF}'"


def test_outcome_model_beats_base_rate_log_loss(spark, sample_dir):
    first_player_won_sql = "(winner IS NOT DISTINCT FROM first_player)::INT"
    ((base_rate,),) = query(
        sample_dir,
        f"SELECT avg({first_player_won_sql}) FROM finished_games WHERE {BEFORE_CUTOFF_FILTER}",
    )
    game_ids, labels, predicted = map(
        np.array, zip(*collect_sorted(outcomes.predict_game_outcome(spark, sample_dir)))
    )
    held_out = query(
        sample_dir,
        f"SELECT game_id FROM finished_games WHERE NOT {BEFORE_CUTOFF_FILTER} ORDER BY 1",
    )

    def log_loss(probability) -> float:
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert list(zip(game_ids)) == held_out
    assert log_loss(predicted) < 0.96 * log_loss(base_rate)


def test_outcome_forecasts_ignore_post_cutoff_results(spark, odd_dir):
    games_df = read_game_facts(spark, odd_dir)
    is_before_cutoff = F.col("finished_at") < timestamp_ntz_literal(DEFAULT_CUTOFF)
    flipped_labels_df = games_df.withColumn(
        "winner", F.when(is_before_cutoff, F.col("winner")).otherwise(F.col("loser"))
    )
    original_forecasts, flipped_forecasts = (
        dict(
            collect_sorted(
                outcomes.forecast_games(facts_df, DEFAULT_CUTOFF),
                "game_id",
                "win_probability",
            )
        )
        for facts_df in (games_df, flipped_labels_df)
    )
    assert original_forecasts == pytest.approx(flipped_forecasts)


def test_returning_players_are_ranked_higher(spark, sample_dir):
    actual = collect_sorted(returns.predict_player_return(spark, sample_dir))
    assert [row[:3] for row in actual] == query(
        sample_dir,
        f"""
        SELECT player_id, count(DISTINCT game_id) FILTER (early) AS games, bool_or(NOT early)
        FROM (SELECT *, create_timestamp < '{DEFAULT_CUTOFF}' AS early FROM route_games)
        WHERE player_id IS NOT NULL GROUP BY 1 HAVING games > 0 ORDER BY 1
        """,
    )
    returned_scores, churned_scores = (
        np.array([row[3] for row in actual if row[2] == label])
        for label in (True, False)
    )
    area_under_curve = (
        np.sign(returned_scores[:, None] - churned_scores).mean() + 1
    ) / 2
    assert area_under_curve > 0.78


def test_return_forecasts_ignore_post_cutoff_moves(spark, odd_dir):
    participation_df = daily_seats(read_table(spark, odd_dir, "game_moves"))
    cutoff = DEFAULT_CUTOFF.date()
    full_forecasts, pre_cutoff_forecasts = (
        dict(
            collect_sorted(
                returns.forecast_returns(input_df, cutoff),
                "player_id",
                "return_probability",
            )
        )
        for input_df in (
            participation_df,
            participation_df.where(F.col("day") < cutoff),
        )
    )
    assert full_forecasts == pytest.approx(pre_cutoff_forecasts)


def test_column_forecasts_ignore_other_post_cutoff_games(spark, odd_dir):
    games_df = read_legal_games(spark, odd_dir)
    subset_filter = (F.col("finished_at") < timestamp_ntz_literal(DEFAULT_CUTOFF)) | (
        F.hash("game_id") > 0
    )
    full_forecasts, subset_forecasts = (
        set(collect_sorted(choices.forecast_columns(input_df, DEFAULT_CUTOFF)))
        for input_df in (games_df, games_df.where(subset_filter))
    )
    assert subset_forecasts and subset_forecasts < full_forecasts


def test_predicted_columns_are_legal_and_beat_popularity_baseline(spark, sample_dir):
    legal_games_sql = (
        "FROM replay_boards JOIN finished_games USING (game_id) WHERE verdict = 'legal'"
    )
    ((training_moves,),) = query(
        sample_dir,
        f"SELECT string_agg(moves, '') {legal_games_sql} AND {BEFORE_CUTOFF_FILTER}",
    )
    held_out = dict(
        query(
            sample_dir,
            f"SELECT game_id, moves {legal_games_sql} AND NOT {BEFORE_CUTOFF_FILTER}",
        )
    )
    actual = collect_sorted(choices.predict_next_column(spark, sample_dir))
    column_counts = Counter(training_moves)
    assert len(actual) == sum(map(len, held_out.values()))
    hits_over_baseline = 0
    for game_id, move_number, played, predicted in actual:
        open_columns = [
            c for c in "1234" if held_out[game_id][: move_number - 1].count(c) < 4
        ]
        assert (
            str(played) == held_out[game_id][move_number - 1]
            and str(predicted) in open_columns
        )
        hits_over_baseline += (predicted == played) - (
            max(open_columns, key=column_counts.get) == str(played)
        )
    assert hits_over_baseline / len(actual) > 0.15


def test_style_clusters_explain_most_of_the_variance(spark, sample_dir):
    actual = collect_sorted(styles.player_style_clusters(spark, sample_dir))
    shares_sql = ", ".join(
        f"avg((grid_column IS NOT DISTINCT FROM {c})::INT)"
        for c in (1, 2, 3, 4, "own", "last")
    )
    expected = query(
        sample_dir,
        f"""
        SELECT player_id, {shares_sql}
        FROM (
            SELECT *, lag(grid_column, 2) OVER game AS own, lag(grid_column) OVER game AS last
            FROM legal_moves WINDOW game AS (PARTITION BY game_id ORDER BY move_number)
        )
        GROUP BY 1 HAVING count(*) >= 30 ORDER BY 1
        """,
    )
    assert [row[:-1] for row in actual] == [pytest.approx(row) for row in expected]
    features = pd.DataFrame(row[1:-1] for row in actual)
    labels = np.array([row[-1] for row in actual])
    within_cluster_sse = (
        ((features - features.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )
    assert set(labels) == set(range(5))
    assert (
        within_cluster_sse <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_only_synthetic_bots_are_flagged(spark, tmp_path):
    rng, messages = Random(4), []
    bots = {"machine-1", "machine-2"}
    players = [*sorted(bots), *(f"person-{n}" for n in range(30))]
    for game_number in range(250):
        played_at = NOON
        for row in game(
            str(game_number), *rng.sample(players, 2), *play_random_game(rng)
        ):
            is_bot = row[1] in bots
            delay_seconds = (
                rng.uniform(0.8, 1) if is_bot else rng.lognormvariate(2, 0.9)
            )
            played_at += timedelta(seconds=delay_seconds)
            messages.append((len(messages), *row[:5], played_at, played_at))
    scores_df = automation.detect_automated_players(
        spark, write_feeds(tmp_path, live_moves=messages)
    )
    assert dict(collect_sorted(scores_df, "player_id", "is_suspect")) == {
        p: p in bots for p in players
    }


def test_moderator_confirmed_bots_score_higher_than_humans(spark, sample_dir):
    reviews_df = spark.read.parquet(f"{sample_dir}/account_reviews.parquet")
    reviews_by_player = reviews_df.where("verdict IN ('automated', 'human')").groupBy(
        "player_id"
    )
    latest_verdicts_df = reviews_by_player.agg(
        F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict")
    )
    scored_df = automation.detect_automated_players(spark, sample_dir).join(
        latest_verdicts_df, "player_id"
    )
    actual = collect_sorted(scored_df, "verdict", "machine_score")
    bot_scores, human_scores = (
        [s for v, s in actual if v == verdict] for verdict in ("automated", "human")
    )
    assert sum(a > b for a in bot_scores for b in human_scores) > 0.7 * len(
        bot_scores
    ) * len(human_scores)


def test_recommends_unplayed_opponents_closest_in_strength(spark):
    rng = Random(5)
    players = {
        f"p{n}": (rng.choice(["night", "evening"]), rng.lognormvariate(0, 1))
        for n in range(80)
    }
    players["loner"] = ("morning", 1.0)
    pairs = {tuple(rng.sample(sorted(players), 2)) for _ in range(400)}
    pairs |= {("p0", f"p{n}") for n in range(8, 80)}
    played_pairs = pairs | {pair[::-1] for pair in pairs}

    expected = []
    for player, (day_part, strength) in sorted(players.items()):
        candidates = [
            p
            for p in players
            if p != player
            and players[p][0] == day_part
            and (player, p) not in played_pairs
        ]
        candidates.sort(
            key=lambda opponent: abs(np.log(players[opponent][1] / strength))
        )
        expected += [
            (player, rank, opponent)
            for rank, opponent in enumerate(candidates[:3], start=1)
        ]
    recommendations_df = matchmaking.recommend_new_opponents(
        make_df(
            spark,
            [(p, *attributes) for p, attributes in players.items()],
            "player_id string, day_part string, strength double",
        ),
        make_df(spark, played_pairs, "player_id string, opponent_id string"),
    )
    assert (
        collect_sorted(
            recommendations_df, "player_id", "suggestion_rank", "opponent_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    "labels", [[], [True, True], [False, True]], ids=["none", "alike", "separable"]
)
def test_degenerate_training_data_yields_valid_probabilities(spark, labels):
    schema = "x double, constant double, label boolean"
    training_df = make_df(
        spark, [(float(n), 1.0, label) for n, label in enumerate(labels)], schema
    )
    model = LogisticModel.fit(training_df, ["x", "constant"], "label")
    ((probability,),) = (
        make_df(spark, [(1e9, 1.0, True)], schema).select(model.probability()).collect()
    )
    assert 0.5 <= probability < 1
