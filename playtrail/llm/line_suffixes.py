"""A suffix array over sequences of line ids, built by distributed prefix doubling with built-in operators.

A suffix starts at a line and runs to the end of its stretch: the lines that follow in the same document until one
that the corpus holds only once, which no repeat can cross. A suffix's ``rank`` is the place in the array of the
first suffix that it cannot yet be told from. Equal suffixes are only ever counted, never gathered, so a line that
a third of all documents share weighs on no task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from playtrail.llm.documents import DOCUMENT_KEY
from playtrail.operators.joins import skew_join
from playtrail.operators.sequences import with_running_aggregates, with_next_value
from playtrail.storage.scratch import materialize


class LineSuffixArray:
    """The suffixes of ``lines``, sorted by their first ``depth`` lines, which is a power of two.

    ``lines`` is stored, and has the document key, each line's ``place`` in its document and its ``line_id``, a
    struct whose field ``high`` is an evenly spread bigint. ``suffixes`` has its other columns too.
    """

    def __init__(self, lines: DataFrame, depth: int):
        self.depth = depth
        firsts = lines.withColumn("rank", lit(0).cast("bigint")).withColumnRenamed(
            "line_id", "next"
        )
        repeated = _count_rank_pairs(firsts).filter("size > 1")
        suffixes = (
            _refine_ranks(firsts, repeated, shiftright("next.high", 50))
            .repartition(*DOCUMENT_KEY)
            .dropDuplicates([*DOCUMENT_KEY, "place"])
            .withColumn(
                "stretch",
                col("place")
                - row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("place")),
            )
            .withColumn("line", col("rank"))
        )
        self._slot_ranks = math.isqrt(lines.count()) + 1
        for doubling in range(depth.bit_length() - 1):
            paired = materialize(
                suffixes.withColumn(
                    "next", lead("rank", 1 << doubling, -1).over(_line_run_window())
                )
            )
            suffixes = _refine_ranks(
                paired, _count_rank_pairs(paired), self._slot("next")
            )
        self.suffixes = materialize(suffixes)

    def prefix(self, column: str) -> Column:
        """The values of ``column`` on the first ``depth`` lines of each suffix."""
        return collect_list(column).over(
            _line_run_window().rowsBetween(0, self.depth - 1)
        )

    def intervals(self, entries: DataFrame) -> DataFrame:
        """For every ``length`` from an entry's ``min_length`` up, the interval of entries with the same first lines.

        ``entries`` is stored, with one row per ``rank`` and the ``lines`` of its prefix; ranks may be left out. An
        ``interval`` is named by its last rank, where the longest common prefix with the next entry is shorter.
        """
        entries = entries.withColumn("line", col("lines")[0])
        neighbours = with_next_value(
            entries.withColumn("entry", struct("*")),
            ["line"],
            "rank",
            "entry",
            self._slot("rank"),
        )
        agreeing = zip_with(
            "entry.lines",
            "next_entry.lines",
            lambda own, following: own.eqNullSafe(following),
        )
        common = coalesce(
            array_position(array_append(agreeing, False), False) - 1, lit(0)
        )
        by_length = (
            materialize(neighbours.select("entry.*", common.alias("common")))
            .withColumn("length", explode(sequence("min_length", size("lines"))))
            .withColumn("interval", when(col("common") < col("length"), col("rank")))
            .withColumn("backwards", -col("rank"))
            .drop("lines", "min_length", "common")
        )
        named = with_running_aggregates(
            by_length,
            ["line", "length"],
            "backwards",
            self._slot("backwards"),
            {"interval": F.min},
        )
        return named.drop("line", "backwards")

    def _slot(self, rank: str) -> Column:
        """Slots of about the square root of all ranks keep both a slot and the list of slots short."""
        return floor(col(rank) / self._slot_ranks)


def _line_run_window() -> WindowSpec:
    return Window.partitionBy(*DOCUMENT_KEY, "stretch").orderBy("place")


def _count_rank_pairs(suffixes: DataFrame) -> DataFrame:
    return suffixes.groupBy("rank", "next").agg(count("*").alias("size"))


def _refine_ranks(suffixes: DataFrame, sizes: DataFrame, slot: Column) -> DataFrame:
    """Split each group of equal ``rank`` by ``next``. A part's rank moves on by the sizes of the parts before it."""
    through = with_running_aggregates(
        materialize(sizes).withColumn("through", col("size")),
        ["rank"],
        "next",
        slot,
        {"through": F.sum},
    )
    ranks = through.selectExpr("rank", "next", "rank + through - size AS refined")
    return (
        skew_join(suffixes, ranks, ["rank", "next"])
        .withColumn("rank", col("refined"))
        .drop("next", "refined")
    )
