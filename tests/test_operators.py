"""Test the general-purpose operators against naive reference implementations."""

from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, spark_partition_id

from playtrail.functions.dates import floor_div
from playtrail.operators import bloom
from playtrail.operators.counts import compare_rows, count_distinct_where
from playtrail.operators.firsts import earliest_rows, first_row
from playtrail.operators.joins import (
    MIN_ROWS_SETTING,
    join_on,
    semi_join,
    skew_join,
    anti_join,
)
from playtrail.operators.percentiles import exact_percentiles
from playtrail.operators.ranges import range_join
from playtrail.operators.sequences import with_running_aggregates, with_next_value
from tests.comparing import assert_same_rows, values


def make_skewed_df(spark, num_rows=3000):
    """Build a DataFrame with key 0 in a third of its rows, a few null keys and duplicate values."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 101 END AS key",
        "pmod(xxhash64(id), 500) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_plain_join(shuffling_spark, how, nulls_match):
    facts_df = make_skewed_df(shuffling_spark)
    lookup_df = shuffling_spark.range(120).selectExpr(
        "nullif(id % 60, 7) AS key", "id AS partner"
    )
    actual_df = skew_join(facts_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert_same_rows(
        actual_df, join_on(facts_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    )


@pytest.mark.parametrize("input_partitions", [1, 8])
def test_skew_join_distributes_hot_key_across_partitions(spark, input_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_ROWS_SETTING, "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")

    facts_df = session.range(30_000, numPartitions=input_partitions).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = skew_join(facts_df, session.range(30_000).toDF("key"), ["key"])
    partition_sizes = [
        size
        for (size,) in values(joined_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert max(partition_sizes) < min(
        sum(partition_sizes) / 7, 2 * median(partition_sizes)
    )


def test_skew_join_returns_same_rows_after_map_output_loss(shuffling_spark):
    spark_env = shuffling_spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids():
        return {
            int(key) for key in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    joined_df = skew_join(
        make_skewed_df(shuffling_spark), shuffling_spark.range(101).toDF("key"), ["key"]
    )
    existing_ids = get_shuffle_ids()
    expected = sorted(joined_df.collect())
    for shuffle_id in get_shuffle_ids() - existing_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    assert get_shuffle_ids() - existing_ids and sorted(joined_df.collect()) == expected


@pytest.mark.parametrize("wanted", [5_000, 20_000])
def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    shuffling_spark, monkeypatch, wanted
):
    # Match the keys-per-word ratio of a production-size filter holding 20 million keys.
    monkeypatch.setattr(bloom, "_WORDS", 1024)
    monkeypatch.setattr(bloom, "_KEYS_PER_FILTER", 5_000)
    history_df = shuffling_spark.range(100_000).selectExpr(
        "id", "string(nullif(id, 0)) AS key"
    )
    filtered_df = bloom.bloom_prefilter(
        history_df, history_df.filter(f"id < {wanted}"), ["key"]
    )
    matches, false_positives = filtered_df.selectExpr(
        f"count_if(id < {wanted})", f"count_if(id >= {wanted})"
    ).first()
    assert matches == wanted and false_positives < 0.015 * (100_000 - wanted)


def test_anti_and_semi_joins_are_null_safe(spark):
    df, stored_df = (
        spark.createDataFrame(zip(keys), "key int")
        for keys in ([None, 1, 2], [None, 1, 1])
    )
    assert values(anti_join(df, stored_df, ["key"]), "key") == [(2,)]
    assert values(semi_join(df, stored_df, ["key"]), "key") == [(None,), (1,)]


def test_null_times_sort_first_and_earliest_rows_keeps_ties(spark):
    df = spark.createDataFrame(
        [(1, 5, "c"), (1, None, "d"), (None, 2, "b"), (None, 2, "a"), (None, 3, "e")],
        "key int, time int, name string",
    )
    assert values(earliest_rows(df, ["key"]), "name") == [("a",), ("b",), ("d",)]
    first_rows_df = df.groupBy("key").agg(
        first_row("time", "name")["name"].alias("name")
    )
    assert values(first_rows_df, "name") == [("a",), ("d",)]


def test_count_distinct_where_supports_more_conditions_than_fit_in_one_bitmask(spark):
    df = make_skewed_df(spark).selectExpr(
        "key % 3 AS key",
        "nullif(value % 40, 0) AS user",
        "nullif(value % 71, 70) AS age",
    )
    counts_df = count_distinct_where(
        df, ["key"], "user", {f"age{age}": f"age = {age}" for age in range(72)}
    )
    distinct_rows = {
        row for row in values(df, "key", "user", "age") if row[1] is not None
    }
    for key, *actual in counts_df.collect():
        assert actual == [
            sum((row[0], row[2]) == (key, age) for row in distinct_rows)
            for age in range(72)
        ]


def test_compare_rows_counts_duplicates_and_is_null_safe(spark):
    left_df = spark.createDataFrame(
        [(1, None)] * 3 + [(None, "a")], "day int, text string"
    )
    right_df = spark.createDataFrame(
        [(1, None), (1, "b"), (None, "a")], "day int, text string"
    )
    differences = values(
        compare_rows(left_df, right_df, "day"),
        "day",
        "in_both",
        "only_left",
        "only_right",
    )
    assert differences == [(None, 1, 0, 0), (1, 1, 2, 1)]


def test_exact_percentiles_match_nearest_rank_per_group(spark):
    df = make_skewed_df(spark).selectExpr(
        "key % 4 AS key", "IF(value < 300, 1000000000L + value, value * value) AS value"
    )
    percentiles = {"least": 0, "median": 50, "high": 99, "greatest": 100}
    pairs = values(df, "key", "value")
    for key, count, *actual in exact_percentiles(
        df, ["key"], "value", percentiles
    ).collect():
        sorted_values = [value for group_key, value in pairs if group_key == key]
        assert count == len(sorted_values)
        assert actual == [
            sorted_values[max(-(-percent * count // 100), 1) - 1]
            for percent in percentiles.values()
        ]


def test_with_next_value_matches_lead_across_buckets(spark):
    df = (
        make_skewed_df(spark)
        .selectExpr("key", "value DIV 3 AS time", "value % 5 AS event")
        .distinct()
    )
    next_event = lead("event").over(Window.partitionBy("key").orderBy("time", "event"))
    actual_df = with_next_value(
        df, ["key"], "time", "event", floor_div(col("time"), 10)
    )
    assert_same_rows(
        actual_df, df.select("key", "event", next_event.alias("next_event"))
    )


def test_running_aggregates_carry_across_buckets(spark):
    df = make_skewed_df(spark).selectExpr(
        "key",
        "value - 250 AS time",
        "nullif(value % 7, 0) AS amount",
        "value % 97 AS low",
    )
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.withColumns(
        {"amount": F.sum("amount").over(window), "low": F.min("low").over(window)}
    )
    actual_df = with_running_aggregates(
        df, ["key"], "time", floor_div(col("time"), 40), {"amount": F.sum, "low": F.min}
    )
    assert_same_rows(actual_df, expected_df)


def test_range_join_matches_each_containing_interval_once(spark):
    points = [-(2**57), -1, 0, 2**32 - 1, 2**32, 2**33, 2**37, 2**41, 2**57]
    points_df = spark.createDataFrame(
        [(1, point) for point in points], "key int, at bigint"
    )
    intervals = [(start, end) for start in points for end in points if start <= end]
    intervals_df = spark.createDataFrame(
        [(key, *interval) for key in (1, 2) for interval in intervals],
        "key int, first bigint, last bigint",
    )
    expected = [
        (point, start, end)
        for point in points
        for start, end in intervals
        if start <= point <= end
    ]
    assert (
        values(range_join(points_df, intervals_df, ["key"]), "at", "first", "last")
        == expected
    )
