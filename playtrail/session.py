"""SparkSession builder with defaults tuned for the jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Daily runs repeat the same query plans, but the default 100-entry cache evicts their classes before reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, parallel partition discovery only adds the overhead of an extra Spark job.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and shuffle partitions come from spark-submit unless overridden."""
    builder = SparkSession.builder.appName("playtrail").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
