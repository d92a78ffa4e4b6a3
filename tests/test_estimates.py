"""Tests that approximate aggregates match the exact results within their error bounds."""

import math

import pytest

from playtrail.analytics import estimates
from tests.comparing import query_marts
from tests.telemetry import at, label, messy_tables, play, social, write_tables

# Enough distinct users to force a sketch into estimation mode.
HIGH_CARDINALITY = 60_000


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    write_tables(data_dir, **messy_tables())
    social_rows = [
        social(at(2 + user % 3), str(user), social_session_id="crowd")
        for user in range(HIGH_CARDINALITY)
    ]
    return write_tables(
        data_dir,
        play_feed_1=[
            play(at(1 + user % 2), user_id=user, play_session_id=f"c{user}")
            for user in range(HIGH_CARDINALITY)
        ],
        play_feed_2=[
            play(
                at(3, f"12:00:00.{user:06}"),
                user_id=user * 3,
                play_session_id=f"c{user}",
                game="go",
            )
            for user in range(HIGH_CARDINALITY)
        ],
        social_feed=[social(at(1), "star", social_session_id="crowd"), *social_rows],
        acquisition_labels=[label("star")],
    )


def assert_close_counts(result_df, data_dir, exact_sql, metric_columns):
    """Assert that keys match exactly and each count is within 5% or 2 of the exact value, whichever is larger."""
    key_columns = [name for name in result_df.columns if name not in metric_columns]
    actual = {
        tuple(row[name] for name in key_columns): row for row in result_df.collect()
    }
    expected = {
        tuple(row[name] for name in key_columns): row
        for row in query_marts(data_dir, exact_sql)
    }
    assert actual.keys() == expected.keys()
    for key, row in expected.items():
        for name in metric_columns:
            assert actual[key][name] == pytest.approx(row[name], rel=0.05, abs=2), (
                key,
                name,
            )


def test_active_users(spark, crowded_dir):
    exact_sql = """
        SELECT period, date_trunc(period, date)::DATE AS period_start, game, count(DISTINCT user_id) AS users
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM activity)
        GROUP BY period, period_start, ROLLUP (game)"""
    assert_close_counts(
        estimates.approx_active_users(spark, crowded_dir),
        crowded_dir,
        exact_sql,
        ["users"],
    )


def test_campaign_reach(spark, crowded_dir):
    exact_sql = """
        SELECT DISTINCT
            campaign_name, date_interaction,
            count(DISTINCT user_id) OVER (PARTITION BY campaign_name, date_interaction) AS users_day,
            count(DISTINCT user_id) OVER (PARTITION BY campaign_name ORDER BY date_interaction) AS users_to_date
        FROM credited WHERE user_id IS NOT NULL"""
    reach_df = estimates.approx_campaign_reach(spark, crowded_dir)
    assert_close_counts(
        reach_df, crowded_dir, exact_sql, ["users_day", "users_to_date"]
    )


def test_audience_overlap(spark, crowded_dir, monkeypatch):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    exact_sql = """
        WITH audiences AS (SELECT game, list(DISTINCT user_id) AS users FROM activity GROUP BY game)
        SELECT
            a.game AS game_a, b.game AS game_b, list_unique(a.users || b.users) AS either_users,
            len(a.users) + len(b.users) - either_users::BIGINT AS shared_users
        FROM audiences a JOIN audiences b ON a.game < b.game"""
    overlaps = {
        row[:2]: row
        for row in estimates.approx_audience_overlap(spark, crowded_dir).collect()
    }
    for game_a, game_b, n_union, n_shared in map(
        dict.values, query_marts(crowded_dir, exact_sql)
    ):
        estimate = overlaps.pop((game_a, game_b))
        # The intersection is estimated from a sample of the union, so its error grows with the size of both.
        assert estimate.shared_users == pytest.approx(
            n_shared, abs=2 + 0.06 * math.sqrt(n_shared * n_union)
        )
        assert estimate.either_users == pytest.approx(n_union, abs=2 + 0.05 * n_union)
    assert not overlaps


def test_session_length_quantiles_are_within_rank_error_bound(spark, crowded_dir):
    exact_sql = """
        SELECT first_game, first_channel, list_sort(list(length)) AS lengths
        FROM sessions JOIN (
            SELECT play_session_id, epoch_us(max(time)) - epoch_us(min(time)) AS length FROM play_rows GROUP BY ALL
        ) USING (play_session_id)
        WHERE length IS NOT NULL GROUP BY ALL"""
    lengths_by_group = {
        (row["first_game"], row["first_channel"]): row["lengths"]
        for row in query_marts(crowded_dir, exact_sql)
    }
    for (
        game,
        channel,
        n_sessions,
        *quantiles,
    ) in estimates.approx_session_length_quantiles(spark, crowded_dir).collect():
        lengths = lengths_by_group.pop((game, channel))
        assert n_sessions == len(lengths) and quantiles == sorted(quantiles)
        for percentile, estimate in zip((50, 90, 99), quantiles):
            ranks = [
                rank
                for rank, length in enumerate(lengths, start=1)
                if length == estimate
            ]
            assert (
                min(abs(rank - percentile * n_sessions / 100) for rank in ranks)
                <= 0.005 * n_sessions + 1
            )
    assert not lengths_by_group


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    hot_keys = {
        row[:3]: row[3:]
        for row in estimates.approx_hot_keys(spark, crowded_dir).collect()
    }
    assert ("play", "play_session_id", "stuck") in hot_keys
    for source, table in (("play", "play_rows"), ("social", "social_feed")):
        for column in (f"{source}_session_id", "user_id"):
            counts = query_marts(
                crowded_dir,
                f"SELECT {column} AS key, count(*) AS n FROM {table} GROUP BY ALL",
            )
            total = sum(row["n"] for row in counts)
            for row in filter(lambda row: row["key"] is not None, counts):
                if estimate := hot_keys.pop((source, column, row["key"]), None):
                    assert row["n"] >= 0.001 * total
                    assert estimate == (
                        pytest.approx(row["n"], abs=0.001 * total),
                        total,
                    )
                else:
                    assert row["n"] < 0.002 * total
    assert not hot_keys
