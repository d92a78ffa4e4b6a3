"""Utilities for half-open ``[start, end)`` spans within a document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document, grouping by ``keys``."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens_at",
            when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
        )
        .withColumn("start", F.max("opens_at").over(window_spec))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def span_gaps(spans: Column, total_length: Column) -> Column:
    """Return the ``start`` and ``length`` of the gaps before, between and after sorted, disjoint ``spans``."""
    return zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(total_length)),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
