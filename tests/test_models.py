"""Evaluate models on held-out rows or on data with known ground truth."""

import numpy as np
import pandas as pd
import pytest

from playtrail.jobs import JOBS
from playtrail.marts.warehouse import Warehouse
from playtrail.models.causal import estimate_adjusted_effect
from playtrail.models.classifier import Classifier
from playtrail.models.first_day import (
    CATEGORICAL_FEATURES,
    ENGAGEMENT_FEATURES,
    build_first_day_profiles,
)
from playtrail.models.segments import HABITS, segment_by_counts
from playtrail.sources.feeds import PURCHASE_EVENT
from tests.comparing import query_marts, values
from tests.telemetry import at, play, write_tables

pytestmark = pytest.mark.slow

SPLIT_SQL = "CASE WHEN {0} <= '2022-04-09' THEN 'train' WHEN {0} <= '2022-04-23' THEN 'test' ELSE 'new' END"
PLAYER_JOIN_CONDITION = "e.user_id = p.user_id AND e.game = p.game"
NEXT_WEEK_OUTCOME_SQL = f"""
    SELECT user_id, game, {SPLIT_SQL.format("acquisition_date")},
        EXISTS (FROM play_rows e WHERE {PLAYER_JOIN_CONDITION} AND e.date - p.acquisition_date BETWEEN 1 AND 7 AND {{}})
    FROM players p"""

# Reference SQL for each job's columns, except the last one, which is the model's prediction.
EXACT_COLUMNS = {
    "return_prediction": NEXT_WEEK_OUTCOME_SQL.format("true"),
    "purchase_propensity": NEXT_WEEK_OUTCOME_SQL.format(f"event = '{PURCHASE_EVENT}'"),
    "session_virality_model": f"""
        SELECT game, social_session_id, {SPLIT_SQL.format("c.date")},
            count(DISTINCT i.user_id) FILTER (i.date - c.date BETWEEN 1 AND 7) >= 3
        FROM creators c JOIN instances i USING (game, social_session_id) GROUP BY ALL""",
    "player_segments": f"""
        SELECT user_id, game, sessions,
            (SELECT count(DISTINCT date) FROM play_rows e WHERE {PLAYER_JOIN_CONDITION}),
            (SELECT count(DISTINCT time) FROM play_rows e WHERE {PLAYER_JOIN_CONDITION} AND event = '{PURCHASE_EVENT}'),
            (SELECT count(DISTINCT social_session_id) FROM all_instances e WHERE {PLAYER_JOIN_CONDITION})
        FROM players p""",
}

# Minimum ROC AUC and maximum absolute difference between the mean score and the positive rate.
ACCURACY_THRESHOLDS = {
    "return_prediction": (0.58, 0.08),
    "purchase_propensity": (0.67, 0.03),
    "session_virality_model": (0.75, 0.08),
}


@pytest.fixture(scope="module")
def on_messy(ahead, shuffling_spark, messy_dir):
    return ahead(
        "test_no_row_is_lost_or_mislabelled",
        lambda name: JOBS[name](shuffling_spark, messy_dir).collect(),
    )


@pytest.fixture(scope="module")
def on_samples(ahead, spark, samples):
    return ahead(
        "test_held_out_accuracy",
        lambda name: JOBS[name](spark, str(samples / "sf0.1")).toPandas(),
    )


@pytest.mark.parametrize("name", EXACT_COLUMNS)
def test_no_row_is_lost_or_mislabelled(on_messy, messy_dir, name):
    rows = on_messy[name].result()
    expected = [
        tuple(row.values()) for row in query_marts(messy_dir, EXACT_COLUMNS[name])
    ]
    assert sorted(row[:-1] for row in rows) == sorted(expected)
    assert all(0 <= row[-1] <= (5 if name == "player_segments" else 1) for row in rows)


@pytest.mark.parametrize("name", ACCURACY_THRESHOLDS)
def test_held_out_accuracy(on_samples, name):
    held_out_pdf = on_samples[name].result().query("split == 'test'")
    labels = held_out_pdf.iloc[:, -2]
    auc = (held_out_pdf.score.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    min_auc, max_bias = ACCURACY_THRESHOLDS[name]
    assert auc >= min_auc
    assert abs(held_out_pdf.score.mean() - labels.mean()) <= max_bias


def test_later_events_change_labels_without_leaking_into_features(spark, tmp_path):
    day1_rows = [
        play(at(1), user_id=user, play_session_id=f"p{user}") for user in (1, 2)
    ]
    day2_rows = [
        play(at(2), event, entry_point="ad", _params='{"tier":"high"}')
        for event in (PURCHASE_EVENT, "device_info")
    ]
    profiles_df = build_first_day_profiles(
        Warehouse(spark, write_tables(tmp_path, play_feed_1=day1_rows + day2_rows))
    )
    retained, churned = values(
        profiles_df,
        "user_id",
        "returned",
        "purchased",
        *ENGAGEMENT_FEATURES,
        *CATEGORICAL_FEATURES,
    )
    assert (retained[:3], churned[:3]) == (("1", True, True), ("2", False, False))
    assert retained[3:] == churned[3:]


def test_single_class_training_data_yields_constant_score(spark):
    df = spark.range(10).selectExpr("id", "id > 7 AS label", "string(id % 2) AS kind")
    predict = Classifier("label", ["id"], ["kind"]).fit(df.where("id <= 7"))
    assert set(values(predict(df), "score")) == {(0.1,)}


def test_segments_converge_to_compact_clusters(spark, samples):
    players_pdf = JOBS["player_segments"](spark, str(samples / "sf0.01")).toPandas()
    log_counts = np.log1p(players_pdf[list(HABITS)].to_numpy())
    points = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    centroids = np.array(
        [points[players_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == players_pdf.segment).mean() >= 0.98
    assert ((points - centroids[players_pdf.segment]) ** 2).sum() <= 0.4 * (
        points**2
    ).sum()


@pytest.mark.parametrize("points", [1, 6])
def test_at_most_k_distinct_points_get_one_segment_each(spark, points):
    df = spark.range(1000).selectExpr(
        f"least(id, {points - 1}) AS plays", "3 AS constant"
    )
    actual = set(
        values(segment_by_counts(df, ["plays", "constant"], 6), "plays", "segment")
    )
    assert actual == {(i, i) for i in range(points)}


def test_adjusted_effect_controls_for_confounder(spark):
    rng = np.random.default_rng(3)
    size = 20_000
    true_effect = 0.05
    confounder = rng.random(size) < 0.5
    treated = rng.random(size) < 0.2 + 0.6 * confounder
    retained = rng.random(size) < 0.2 + 0.5 * confounder + true_effect * treated
    pdf = pd.DataFrame(
        {
            "keen": confounder,
            "social": treated,
            "stayed": retained,
            "game": "go",
            "fold": np.arange(size) % 2,
        }
    )
    effects_df = estimate_adjusted_effect(
        spark.createDataFrame(pdf), "social", "stayed", ["keen"], ["game"], "game"
    )
    overall = effects_df.where("game IS NULL").first()
    assert overall.raw_difference > 0.3
    assert (
        overall.effect_low
        < true_effect
        < overall.effect_high
        < overall.effect_low + 0.04
    )


def test_social_causal_effect_covers_every_observed_platform_player(spark, messy_dir):
    observed_players_sql = """
        SELECT game, count(*) AS players FROM players
        WHERE first_channel = 'anonymous_channel' AND acquisition_date + 7 <= (FROM last_day) GROUP BY ROLLUP (game)"""
    rows = JOBS["social_causal_effect"](spark, messy_dir).collect()
    expected = {
        row["game"]: row["players"]
        for row in query_marts(messy_dir, observed_players_sql)
    }
    assert {row.game: row.players for row in rows} == expected
    assert all(
        (row.effect is None) == (row.social_players in (0, row.players)) for row in rows
    )
