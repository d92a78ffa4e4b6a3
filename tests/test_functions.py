"""Tests for column expressions. The malformed JSON and unusual event names are synthetic test data."""

import hashlib
import json
from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from playtrail.functions.dates import (
    HOUR,
    floor_div,
    bucket_start,
    time_bucket,
    utc_day,
    week_start,
)
from playtrail.functions.json_text import strict_object_keys
from playtrail.functions.text import (
    experiment_name,
    is_missing,
    string_param,
    surrogate_key,
    integer_param,
)


def evaluate(spark, expression, schema, rows):
    table = spark.createDataFrame(list(rows), schema).select(expression).toArrow()
    return table.column(0).to_pylist()


def test_surrogate_key_treats_null_as_empty_string(spark):
    keys = evaluate(
        spark,
        surrogate_key("a", "b"),
        "a string, b string",
        [("é", "y"), (None, "y"), (None, None)],
    )
    assert keys == [
        hashlib.md5(text.encode()).hexdigest() for text in ("é-y", "-y", "-")
    ]


def test_is_missing_matches_null_and_empty_but_not_whitespace(spark):
    assert evaluate(spark, is_missing("a"), "a string", [(None,), ("",), (" ",)]) == [
        True,
        True,
        False,
    ]


def test_experiment_name_extracts_text_after_first_marker(spark):
    cases = {
        "ab_x": "x",
        "tab_open": "open",
        "üab_Menü": "Menü",
        "ab_ab_x": "ab_x",
        "ab_a\rb\nc": "a\rb",
        "ab_": "",
        "about": None,
        "AB_x": None,
        None: None,
    }
    assert evaluate(
        spark, experiment_name("event"), "event string", zip(cases)
    ) == list(cases.values())


def test_string_param_extracts_first_complete_value(spark):
    cases = {
        ('{"ab_x":"B"}', "ab_x"): "B",
        ('{"ü":"😀","ab_ü":"Ü"}', "ab_ü"): "Ü",
        ('{"ab_x":""}', "ab_x"): "",
        ('{"o":{"ab_x":"B"},"ab_x":"C"}', "ab_x"): "B",
        ('{"ab_x(":"a\nb","ab_x(":"C"', "ab_x("): "C",
        ('{"ab_\\E":"\n","ab_\\E":"D"}', "ab_\\E"): "D",
        ('{"":"E"}', ""): "E",
        ('{"ab_1x5":"B"}', "ab_1.5"): None,
        ('{"ab_x": "B"}', "ab_x"): None,
        ('{"ab_x":2}', "ab_x"): None,
        ('{"ab_x":"B', "ab_x"): None,
        (None, "ab_x"): None,
        ('{"ab_x":"B"}', None): None,
    }
    assert evaluate(
        spark, string_param("text", "key"), "text string, key string", cases
    ) == list(cases.values())


def test_integer_param_parses_only_complete_int64_values(spark):
    cases = {
        '{"n":99}': 99,
        '{"n": 7 ,"m":1}': 7,
        '{"n":1.5}': None,
        '{"n":49': None,
        '{"n":"9"}': None,
    }
    cases |= {
        '{"n":-5}': -5,
        f'{{"n":{2**63 - 1}}}': 2**63 - 1,
        f'{{"n":{2**63}}}': None,
    }
    assert evaluate(
        spark, integer_param("text", "n"), "text string", zip(cases)
    ) == list(cases.values())


def test_strict_object_keys_accepts_only_valid_json_objects(spark):
    valid = [
        ' {"a":1,"a":null,"b":{"c":[1e5,-0.5]}}\n',
        "{}",
        r'{"\u00e9\n":"\""}',
        '{"a":"%s"}' % ("x\\n" * 50_000),
    ]
    invalid = [
        "",
        "[]",
        "{'a':1}",
        '{"a":1,}',
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"\t"}',
        '{"a":1} {}',
        '{},"b":{}',
        "{",
    ]
    keys = evaluate(
        spark,
        strict_object_keys(col("text")),
        "text string",
        zip([*valid, *invalid, None]),
    )
    assert keys == [list(json.loads(text)) for text in valid] + [None] * (
        len(invalid) + 1
    )


def test_floor_div_is_exact_for_large_and_negative_values(spark):
    numbers = [-7, -6, -1, 0, 5, 2**62 + 1]
    assert evaluate(spark, floor_div(col("n"), 3), "n bigint", zip(numbers)) == [
        n // 3 for n in numbers
    ]


def test_day_and_hour_buckets_use_utc(spark):
    times = [
        (datetime(2022, 4, 1, 0, 10, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 59, tzinfo=UTC),),
    ]
    assert evaluate(spark, utc_day("t"), "t timestamp", times) == [
        time.date() for (time,) in times
    ]
    hours = evaluate(
        spark, bucket_start(time_bucket("t", HOUR), HOUR), "t timestamp", times
    )
    assert hours == [time.replace(minute=0) for (time,) in times]


def test_weeks_start_on_monday(spark):
    sunday = date(2022, 4, 10)
    monday = date(2022, 4, 11)
    assert evaluate(spark, week_start("d"), "d date", [(sunday,), (monday,)]) == [
        date(2022, 4, 4),
        monday,
    ]
