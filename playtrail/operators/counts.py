"""Exact distinct counts and row-level table comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

_BITS_PER_MASK = 63


def count_distinct_where(
    df: DataFrame, keys: Sequence[str], value_col: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Count the distinct non-null values per group among the rows matching each named SQL condition.

    One ``count_distinct`` per condition would duplicate every row once per condition. Instead, the first
    aggregation builds a bitmask of matched conditions for each value, which also distributes skewed groups
    by value, and the second counts the set bits.
    """
    masks, counts = [], []
    for mask_index, batch in enumerate(batched(conditions.items(), _BITS_PER_MASK)):
        mask_sql = " | ".join(
            f"IF({condition}, {1 << bit}L, 0L)"
            for bit, (_, condition) in enumerate(batch)
        )
        masks.append(
            expr(f"IF({value_col} IS NULL, 0L, bit_or({mask_sql})) AS _met{mask_index}")
        )
        counts += (
            expr(f"sum(getbit(_met{mask_index}, {bit})) AS {name}")
            for bit, (name, _) in enumerate(batch)
        )
    return df.groupBy(*keys, value_col).agg(*masks).groupBy(*keys).agg(*counts)


def compare_rows(
    left: DataFrame, right: DataFrame, group_col: str, *, few_repeats: bool = False
) -> DataFrame:
    """Compare two tables as multisets of rows, using null-safe equality, for each value of ``group_col``.

    Returns ``group_col``, ``in_both``, ``only_left`` and ``only_right``. Set ``few_repeats`` if each table has few
    duplicates to skip map-side aggregation, which would hold a task's entire input without reducing it.
    """
    combined = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    if few_repeats:
        combined = combined.repartition(*left.columns)
    row_counts = combined.groupBy(*left.columns).agg(
        expr("count_if(_left) AS _m"), expr("count_if(NOT _left) AS _n")
    )
    return row_counts.groupBy(group_col).agg(
        expr("sum(least(_m, _n)) AS in_both"),
        expr("sum(greatest(_m - _n, 0)) AS only_left"),
        expr("sum(greatest(_n - _m, 0)) AS only_right"),
    )
