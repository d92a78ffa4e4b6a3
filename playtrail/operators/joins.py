"""Equi-joins with optional null-safe matching, and a salted join for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from playtrail.operators.sizes import fits_broadcast

# Keys with fewer rows than this are not worth salting, regardless of their share of the table.
MIN_ROWS_SETTING = "spark.playtrail.skew.minRows"
DEFAULT_MIN_ROWS = 50_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns; ``nulls_match`` makes it null-safe."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, using null-safe equality.

    Uses an anti join because ``NOT IN`` would broadcast every key in ``right`` and return no rows if
    any of them were null.
    """
    return join_on(left, right.select(*keys), keys, "left_anti", nulls_match=True)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``, using null-safe equality."""
    return join_on(left, right.select(*keys), keys, "left_semi", nulls_match=True)


def salt_bucket_count(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if there are no hot keys.

    Keys are counted in sixteen hash buckets per shuffle partition, which bounds both the count's shuffle and
    the result collected to the driver. A bucket is hot if it has more rows than an average partition.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_ROWS_SETTING, None) or DEFAULT_MIN_ROWS)
    bucket = pmod(xxhash64(*keys), lit(16 * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(sum(bucket_sizes.values()) / num_partitions, min_rows)
    skew_ratios = {
        bucket_id: size / threshold
        for bucket_id, size in bucket_sizes.items()
        if size > threshold
    }
    if not skew_ratios:
        return None
    # Salt buckets of 1/16 of the threshold keep the load balanced even when several land in one partition.
    map_entries = ", ".join(
        f"{bucket_id}L, {math.ceil(16 * ratio)}"
        for bucket_id, ratio in skew_ratios.items()
    )
    return coalesce(try_element_at(expr(f"map({map_entries})"), bucket), lit(1))


def row_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt below ``num_buckets`` for each row. Unlike ``rand()``, it is stable across task retries.

    Hashing the row's values spreads a key that arrives in one partition; the partition ID spreads duplicate rows.
    """
    hashable_cols = [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    return pmod(xxhash64(spark_partition_id(), *hashable_cols), num_buckets).cast("int")


class SkewedFacts:
    """The left side of one or more joins, in which a single key may hold a large share of the rows.

    If either side is within Spark's broadcast threshold, a plain join is used. Otherwise one pass over
    the key columns finds the hot keys, their rows are salted, and only their lookup rows are
    replicated for each salt. Adaptive query execution is not sufficient here, because it does not split
    a join whose partitioning is shared with an aggregation.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``measured_on``. If it
    lacks some of the key columns, skew is detected from the remaining ones.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], measured_on: DataFrame | None = None
    ):
        self.rows = df
        self.keys = list(keys)
        self.measured_on = df if measured_on is None else measured_on

    def join(
        self, lookup: DataFrame, how: str = "inner", *, nulls_match: bool = False
    ) -> DataFrame:
        """Join to ``lookup``, salting hot keys if needed. Returns the same rows as :func:`join_on`."""
        if self._is_small or fits_broadcast(lookup) or self._splits is None:
            return join_on(self.rows, lookup, self.keys, how, nulls_match=nulls_match)
        salted = self.rows.withColumn("_salt", row_salt(self.rows, self._splits))
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), self._splits - 1))
        )
        return join_on(
            salted, replicated, [*self.keys, "_salt"], how, nulls_match=nulls_match
        ).drop("_salt")

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.rows)

    @cached_property
    def _splits(self) -> Column | None:
        return salt_bucket_count(
            self.measured_on,
            [key for key in self.keys if key in self.measured_on.columns],
        )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Perform a single skew-aware join using :class:`SkewedFacts`."""
    return SkewedFacts(facts, keys, measured_on).join(
        lookup, how, nulls_match=nulls_match
    )
