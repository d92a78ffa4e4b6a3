"""Point-in-interval range join on timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit, when

from playtrail.operators.joins import skew_join

# Buckets are 2**bits microseconds wide: roughly an hour, a day, two weeks, and the entire time range.
_BUCKET_BITS = (32, 36, 40, 63)


def range_join(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``points`` to ``intervals`` on ``keys`` where ``at`` is between ``first`` and ``last``.

    All three are in microseconds, and both bounds are inclusive. Each interval is assigned to the one or two narrowest
    buckets that cover it, and each point probes one bucket per width. Hot keys therefore only pair rows that are close
    in time, and decades-long intervals caused by bad clocks are not replicated for every hour.
    """
    candidate_bits = (
        when(expr(f"(last >> {bits}) - (first >> {bits}) <= 1"), bits)
        for bits in _BUCKET_BITS
    )
    bucketed = intervals.withColumn("_bits", coalesce(*candidate_bits))
    bucketed = bucketed.withColumn(
        "_slot", expr("explode(sequence(first >> _bits, last >> _bits))")
    )
    probes = points.withColumn("_bits", explode(lit(list(_BUCKET_BITS)))).withColumn(
        "_slot", expr("at >> _bits")
    )
    joined = skew_join(probes, bucketed, [*keys, "_bits", "_slot"])
    return joined.filter("at BETWEEN first AND last").drop("_bits", "_slot")
