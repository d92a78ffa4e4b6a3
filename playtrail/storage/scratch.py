"""Materialization of intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playtrail.storage.locations import Location, OwnedFolder

# Environment variable that sets the scratch directory for local sessions without ``spark.checkpoint.dir``.
SCRATCH_DIR_ENV_VAR = "PLAYTRAIL_SCRATCH_DIR"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which a cluster must set.

    A local session without it uses the folder in ``PLAYTRAIL_SCRATCH_DIR``, or else Spark's warehouse.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = os.environ.get(SCRATCH_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return Location(spark, path)


def scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a shared directory that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    scope_dir = _scope.get()
    if scope_dir is not None:
        return OwnedFolder(scope_dir, "scratch")
    scratch_dir = OwnedFolder(shared_folder(spark), "playtrail")
    scratch_dir.remove_at_exit()
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    scope_dir = OwnedFolder(shared_folder(spark), "playtrail")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, it
    computes the rows once, and gives downstream steps column pruning and accurate size statistics.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, and delete any intermediate results it materialized."""
    output_dir = scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_read_back(compute(), output_dir)


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in sequence, materializing each result and then deleting the previous one."""
    previous_dir: OwnedFolder | None = None
    for step in steps:
        output_dir = scratch_folder(df.sparkSession)
        with scratch_scope(df.sparkSession):
            df = _write_and_read_back(step(df), output_dir)
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = output_dir
    return df


def _write_and_read_back(df: DataFrame, output_dir: OwnedFolder) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.mode("append").parquet(output_dir.path)
    return output_dir.spark.read.schema(df.schema).parquet(output_dir.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
