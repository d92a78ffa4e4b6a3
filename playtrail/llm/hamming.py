"""A multi-index Hamming join that finds every pair of signatures within a radius.

A signature is split into chunks. If two signatures differ in at most ``chunks * (errors + 1) - 1`` symbols, then by
the pigeonhole principle some chunk differs in at most ``errors``. Each chunk is therefore indexed once for every
way to mask that many of its symbols, which guarantees that such a pair shares a bucket.

Buckets can be heavily skewed (one may hold a third of all rows), so their pairs are never fully enumerated. Members
are first compared only with the bucket's hub, its most central member. Once the caller has merged those matches
into connected components, only cross-component pairs remain to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from playtrail.operators.joins import salt_bucket_count, skew_join
from playtrail.storage.scratch import materialize

Items = dict[str, np.ndarray]
"""Some items, as an array for each column. Two of them are compared by NumPy's rules of broadcasting."""

_MAX_NODE_ID = 2**63 - 1
_ROWS_PER_BLOCK = 16


@dataclass(frozen=True)
class SignatureLayout:
    """Bit layout of a signature: ``chunks`` bigints, each packing ``symbols`` symbols of ``bits`` bits."""

    chunks: int = 24
    symbols: int = 5
    bits: int = 12
    errors: int = 1

    def __post_init__(self):
        if self.symbols * self.bits > 62 or not 0 <= self.errors < self.symbols:
            raise ValueError(
                "a chunk must fit into 62 bits, and have more symbols than errors"
            )

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def masks(self) -> list[int]:
        """Return one bitmask per combination of ``errors`` ignored symbols, selecting the remaining symbols."""
        symbol_subsets = combinations(range(self.symbols), self.symbols - self.errors)
        return [
            sum((1 << self.bits) - 1 << self.bits * symbol for symbol in subset)
            for subset in symbol_subsets
        ]

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the Hamming distance in symbols between signatures whose chunks are on the last axis."""
        ones = sum(1 << self.bits * symbol for symbol in range(self.symbols))
        top_bits = ones << self.bits - 1
        low_bits, diff = top_bits - ones, left ^ right
        # The addition carries into the top bit of each symbol that has any lower bit set.
        return np.bitwise_count(((diff & low_bits) + low_bits | diff) & top_bits).sum(
            axis=-1, dtype=np.int32
        )


class HammingIndex:
    """An index over materialized ``items`` with a unique bigint ``node`` and a ``signature``.

    Any other array columns must also have a fixed length. Both search methods return distinct node pairs
    (``a``, ``b``) that are within the radius and satisfy the ``may_match`` predicate.
    """

    def __init__(
        self,
        items: DataFrame,
        layout: SignatureLayout,
        may_match: Callable[[Items, Items], np.ndarray],
    ):
        self._items = items.select("node", struct("*").alias("item"))
        self._are_close = partial(_are_close, layout, may_match)
        members = materialize(_find_shared_buckets(items, layout))
        hubs = members.groupBy("bucket").agg(
            F.max(struct("company", "node"))["node"].alias("hub")
        )
        hub_edges = skew_join(members.drop("company"), hubs, ["bucket"]).filter(
            "node != hub"
        )
        self._spokes = materialize(
            hub_edges.groupBy("node", "hub").agg(
                collect_list("bucket").alias("buckets")
            )
        )
        self._buckets_per_item = layout.chunks * len(layout.masks())

    def hub_pairs(self) -> DataFrame:
        """Return the matching pairs of bucket members and their hubs, at most one per index entry."""
        are_close = self._are_close

        @arrow_udf("boolean")
        def compare_with_hub(members: pa.Array, hubs: pa.Array) -> pa.Array:
            return pa.array(are_close(_as_items(members), _as_items(hubs)))

        pairs = self._spokes.select("node", "hub").join(self._items, "node")
        pairs = skew_join(
            pairs, self._items.toDF("hub", "other"), ["hub"], measured_on=self._spokes
        )
        return pairs.filter(compare_with_hub("item", "other")).selectExpr(
            "node AS a", "hub AS b"
        )

    def remaining_pairs(self, components: DataFrame, tile_side: int = 512) -> DataFrame:
        """Return the remaining cross-component matches, given a mapping from ``node`` to ``component``.

        Within each bucket, members outside the largest component are compared with all members. The comparisons
        are split into tiles of about ``tile_side`` rows and columns, and each tile emits only its matching pairs.
        """
        members = self._merged_buckets().join(components, "node", "left")
        members = materialize(
            members.selectExpr("bucket", "node", "nvl(component, node) AS component")
        )
        multi_component_buckets = (
            members.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                F.max(struct("count", "component")).alias("largest"),
            )
            .filter("size > largest.count")
            .selectExpr(
                "bucket",
                "largest.component AS largest",
                f"ceil((size - largest.count) / {tile_side}) AS rows",
                f"ceil(size / {tile_side}) AS columns",
            )
        )
        tiles = (
            skew_join(members, multi_component_buckets, ["bucket"])
            .join(self._items, "node")
            .selectExpr(
                "bucket",
                "item",
                f"if(component = largest, {_MAX_NODE_ID}, component) AS component",
                "if(component = largest, -1, pmod(xxhash64(node), rows)) AS row",
                "pmod(xxhash64(node), columns) AS column",
                "transform(sequence(0, rows - 1), each -> array(each, column)) AS down",
                "transform(sequence(0, columns - 1), each -> array(row, each)) AS across",
            )
            .withColumn(
                "tile", expr("explode(if(row < 0, down, array_union(down, across)))")
            )
            .groupBy("bucket", "tile")
            .agg(
                expr(
                    "collect_list(struct(item, component, tile[0] = row, tile[1] = column)) AS members"
                )
            )
        )
        pairs = tiles.select("members").mapInArrow(
            partial(_find_close_pairs_in_tiles, self._are_close), "a long, b long"
        )
        return pairs.distinct()

    def _merged_buckets(self) -> DataFrame:
        """Return (``bucket``, ``node``) rows for non-hub members, merging a hub's buckets if they overlap heavily.

        Similar items share dozens of buckets and would otherwise be compared in each. Merging n buckets reduces
        the total number of pairs once members appear in sqrt(n) of them on average.
        """
        overlaps = self._spokes.groupBy("hub").agg(
            avg(size("buckets")).alias("overlap")
        )
        buckets_sql = f"if(overlap * overlap >= {self._buckets_per_item}, array(xxhash64(hub)), buckets)"
        return skew_join(self._spokes, overlaps, ["hub"]).selectExpr(
            f"explode({buckets_sql}) AS bucket", "node"
        )


def _as_items(structs: pa.StructArray) -> Items:
    def to_ndarray(values: pa.Array) -> np.ndarray:
        if pa.types.is_nested(values.type):
            return values.flatten().to_numpy().reshape(len(values), -1)
        return values.to_numpy(zero_copy_only=False)

    return dict(zip(structs.type.names, map(to_ndarray, structs.flatten())))


def _are_close(
    layout: SignatureLayout, may_match: Callable, left: Items, right: Items
) -> np.ndarray:
    return (
        layout.distance(left["signature"], right["signature"]) <= layout.radius
    ) & may_match(left, right)


def _find_close_pairs_in_tiles(
    are_close: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's matching (row, column) pairs in which the row has the smaller component id."""
    for batch in batches:
        structs, *other_fields = batch["members"].flatten().flatten()
        items, (components, is_row, is_column) = _as_items(structs), (
            field.to_numpy(False) for field in other_fields
        )
        for start, end in pairwise(
            accumulate(batch["members"].value_lengths().to_pylist(), initial=0)
        ):
            tile_rows, tile_columns = (
                start + np.flatnonzero(mask[start:end]) for mask in (is_row, is_column)
            )
            tile_rows = tile_rows[np.argsort(components[tile_rows])]
            for block_start in range(0, len(tile_rows), _ROWS_PER_BLOCK):
                rows = tile_rows[block_start : block_start + _ROWS_PER_BLOCK, None]
                columns = tile_columns[components[tile_columns] > components[rows[0]]]
                left, right = (
                    {name: values[indices] for name, values in items.items()}
                    for indices in (rows, columns)
                )
                row, column = np.nonzero(
                    (components[rows] < components[columns]) & are_close(left, right)
                )
                if len(row):
                    yield pa.record_batch(
                        [
                            *np.sort(
                                [left["node"][row, 0], right["node"][column]], axis=0
                            )
                        ],
                        ["a", "b"],
                    )


def _find_shared_buckets(items: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return (``bucket``, ``node``, ``company``) rows for buckets with more than one entry.

    ``company`` is a centrality score: the total size of the node's shared buckets. The member with the highest
    score is the most central, such as the original of many edited copies.
    """
    entries = (
        items.select("node", posexplode("signature").alias("chunk", "symbols"))
        .withColumn(
            "mask",
            explode(array(*(lit(mask).cast("bigint") for mask in layout.masks()))),
        )
        .select(
            xxhash64("chunk", "mask", col("symbols").bitwiseAND(col("mask"))).alias(
                "bucket"
            ),
            "node",
        )
    )
    # Skewed buckets are too large for one task, so they bypass the window count and are aggregated separately.
    salt_count = salt_bucket_count(entries, ["bucket"])
    unskewed = entries if salt_count is None else entries.filter(salt_count == 1)
    shared = unskewed.withColumn(
        "size", count("*").over(Window.partitionBy("bucket"))
    ).filter("size > 1")
    if salt_count is not None:
        skewed = materialize(entries.filter(salt_count > 1))
        bucket_sizes = (
            skewed.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        )
        shared = shared.unionByName(skew_join(skewed, bucket_sizes, ["bucket"]))
    return shared.select(
        "bucket",
        "node",
        F.sum("size").over(Window.partitionBy("node")).alias("company"),
    )
