"""First-row and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, struct


def first_row(*columns: Column | str) -> Column:
    """Return an aggregate expression for the group's first row as a struct, ordered by ``columns``, nulls first.

    Later columns break ties, so the result never depends on row order. Unlike a window over the group,
    it supports map-side aggregation; unlike ``min_by``, it keeps rows with a null sort key.
    """
    return F.min(struct(*columns))


def top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_rank: int = 1,
) -> DataFrame:
    """Return the rows ranked up to ``max_rank`` in each group, including ties, with a ``rank`` column.

    Spark applies the rank limit in each map task, so even for a very large group only each
    task's top rows are shuffled.
    """
    ranked = df.withColumn(
        "rank", rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= max_rank)


def earliest_rows(
    df: DataFrame, keys: Sequence[str], time_col: str = "time"
) -> DataFrame:
    """Return all rows with the earliest timestamp in each group; nulls sort first."""
    return top_ranked(df, keys, [time_col]).drop("rank")
