"""DataFrame input size estimates from query plan statistics, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``; a table of unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` reads no more than the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        input_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
