"""Tests for invite suggestions and next-game recommendations."""

import random
from collections import defaultdict

import pytest

from playtrail.graphs.contacts import suggest_invites
from playtrail.models.recommendations import (
    DEFAULT_LAST_TRAINING_DAY,
    next_game_recommendations,
    recommend_games,
)
from tests.comparing import query_marts, values

pytestmark = pytest.mark.slow


def test_invite_suggestions_match_brute_force_on_graph_with_two_hubs(spark):
    rng = random.Random(1)
    users = [f"u{i}" for i in range(80)]
    edges = [("hub", user) for user in users] + [("twin", user) for user in users[20:]]
    adjacency = defaultdict(set)
    for a, b in edges + [rng.sample(users[:40], 2) for _ in range(70)]:
        adjacency[a].add(b)
        adjacency[b].add(a)
    expected = []
    for user, contacts in sorted(adjacency.items()):
        ranked = sorted(
            (-len(contacts & adjacency[other]), other)
            for other in adjacency.keys() - contacts - {user}
        )
        expected += [
            (user, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(ranked[:5], 1)
            if neg_count < -1
        ]
    contacts_df = spark.createDataFrame(
        [(user, other) for user in adjacency for other in adjacency[user]],
        ["user", "contact"],
    )
    actual = values(
        suggest_invites(contacts_df),
        "user_id",
        "suggestion_rank",
        "suggested_user_id",
        "mutual_contacts",
    )
    assert actual == expected


def test_co_occurring_games_rank_above_popular_games(spark):
    games_per_user = [
        ["chess"],
        ["chess", "go", "snake"],
        *[["chess", "go"]] * 8,
        *[["snake"]] * 12,
        ["darts"],
        ["bingo"],
    ]
    players_df = spark.createDataFrame(
        [
            (str(user), game)
            for user, games in enumerate(games_per_user)
            for game in games
        ],
        ["user_id", "game"],
    )
    actual = values(
        recommend_games(players_df).filter("user_id IN ('0', '1')"),
        "user_id",
        "game_rank",
        "game",
    )
    assert actual == [
        ("0", 1, "go"),
        ("0", 2, "snake"),
        ("0", 3, "bingo"),
        ("1", 1, "bingo"),
        ("1", 2, "darts"),
    ]


def test_recommendation_hit_rate_exceeds_half_on_holdout(spark, samples):
    data_dir = str(samples / "sf0.01")
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for row in query_marts(
        data_dir, "SELECT user_id, game, acquisition_date FROM players"
    ):
        (train if row["acquisition_date"] <= DEFAULT_LAST_TRAINING_DAY else holdout)[
            row["user_id"]
        ].add(row["game"])
    for user, game in values(
        next_game_recommendations(spark, data_dir), "user_id", "game"
    ):
        recommended[user].add(game)
    assert recommended.keys() == train.keys() and all(
        len(recommended[user] - games) == 3 for user, games in train.items()
    )
    hits = [
        bool(recommended[user] & holdout[user])
        for user in train.keys() & holdout.keys()
    ]
    assert sum(hits) > 0.5 * len(hits)
