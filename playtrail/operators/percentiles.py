"""Exact percentiles without sorting entire groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from playtrail.operators.joins import join_on
from playtrail.storage.scratch import materialize

# Values are binned by this many leading bits, giving at most 2**17 bins, each 0.05% wide.
_BIN_BITS = 12


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``row_count`` and each named percentile per group, using the nearest-rank method.

    ``value_col`` must be a non-null, non-negative bigint. A histogram locates the bin containing each
    target rank, and only the distinct values in those bins are sorted.
    """
    low_bits = f"greatest(length(bin({value_col})) - {_BIN_BITS}, 0)"
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumn(
            "bin", expr(f"shiftleft(shiftright({value_col}, {low_bits}), {low_bits})")
        )
    )

    group_window = Window.partitionBy(*keys)
    target_bins = (
        value_counts.groupBy(*keys, "bin")
        .agg(F.sum("copies").alias("in_bin"))
        .withColumn("row_count", F.sum("in_bin").over(group_window))
        .withColumn(
            "below", F.sum("in_bin").over(group_window.orderBy("bin")) - col("in_bin")
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "rank_in_bin",
            expr("greatest((percent * row_count + 99) DIV 100, 1) - below"),
        )
        .filter("rank_in_bin BETWEEN 1 AND in_bin")
    )

    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*keys, "bin", "percent").orderBy(value_col)
    )
    return (
        join_on(value_counts, target_bins, [*keys, "bin"], nulls_match=True)
        .withColumn("reached", cumulative_count)
        .filter("reached >= rank_in_bin")
        .groupBy(*keys, "row_count")
        .agg(
            *(
                expr(f"min(IF(percent = {percent}, {value_col}, NULL)) AS {name}")
                for name, percent in percentiles.items()
            )
        )
    )
