"""Helpers for reading corpus tables and joining results back to their source documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from playtrail.storage.locations import Location

# Column names produced by :func:`document_key`.
DOCUMENT_KEY = ["id", "digest"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, f"{data_dir}/{name}.parquet").exists()


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to the replacement character."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> list[Column]:
    """Return two non-null bigints that identify and order documents, even if ``doc_id`` is null or duplicated."""
    return [
        coalesce("doc_id", lit(2**63 - 1)).alias("id"),
        xxhash64("text").alias("digest"),
    ]


def annotate_documents(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    join_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join ``docs`` to ``results`` and add the columns returned by ``derive_columns``.

    ``derive_columns`` receives the matching result row as a struct, or null if there is no match. ``results`` must
    have at most one row per key. ``join_keys`` maps its key columns to expressions on ``docs`` and defaults to the
    document key.
    """
    temp_col = "_" * max(map(len, docs.columns)) + "result"
    join_conditions = [
        value == col(temp_col)[column]
        for column, value in (
            join_keys or dict(zip(DOCUMENT_KEY, document_key()))
        ).items()
    ]
    joined = docs.join(
        results.select(struct("*").alias(temp_col)), join_conditions, "left"
    )
    return joined.withColumns(dict(derive_columns(col(temp_col)))).drop(temp_col)


def with_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the given ``fields`` of ``struct_col`` as top-level columns, evaluating the struct only once."""
    temp_col = "_" * max(map(len, df.columns)) + "record"
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({field: col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )
