"""An input split size limit for tasks that sort all the rows they read."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# Events are over 20x larger in a sort than in Parquet, so Spark's default 128 MB split expands to gigabytes.
_MAX_SPLIT_BYTES = 16 * 2**20

_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size, so larger scans use more tasks instead of larger ones.

    Partitioned writes sort each task's rows, as do aggregations over strings or structs. Contexts may
    overlap; the last to exit restores the setting.
    """
    with _lock:
        if (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            > _MAX_SPLIT_BYTES
        ):
            _original_settings[spark] = spark.conf.get(_MAX_PARTITION_BYTES_SETTING)
            spark.conf.set(_MAX_PARTITION_BYTES_SETTING, _MAX_SPLIT_BYTES)
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                if spark in _original_settings:
                    spark.conf.set(
                        _MAX_PARTITION_BYTES_SETTING, _original_settings.pop(spark)
                    )
