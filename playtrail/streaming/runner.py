"""Write a stream to a table, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playtrail.storage.scratch import scratch_scope
from playtrail.storage.tables import DayPartitionedTable

CHECKPOINTS_FOLDER = "_checkpoints"


def run_micro_batches(
    table: DayPartitionedTable,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    interval: str | None,
    state_tables: Sequence[DayPartitionedTable] = (),
) -> DataFrame:
    """Call ``apply_batch(batch_df, run_id)`` for each micro-batch of ``stream``, then return the rows of ``table``.

    After a failure, Spark replays the uncommitted batch with the same ``run_id``. The batch is skipped if ``table``
    records that run as finished, so ``apply_batch`` must write ``table`` after any ``state_tables``. All streaming
    state lives in these tables rather than on the executors, and each batch reads only the partitions it needs.
    """
    checkpoint = table.location.parent / CHECKPOINTS_FOLDER / table.spec.name
    if table.is_built() and not checkpoint.exists():
        raise RuntimeError(
            f"{table.location.path} has lost its checkpoint {checkpoint.path}; use a new warehouse"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not table.is_built():
            raise RuntimeError(
                f"{checkpoint.path} has lost its table {table.location.path}; use a new warehouse"
            )
        run_id = f"batch_{batch_id}"
        for output_table in (*state_tables, table):
            output_table.recover()
        if not table.has_finished(run_id):
            with scratch_scope(table.spark):
                apply_batch(batch_df, run_id)
            for output_table in (*state_tables, table):
                output_table.compact(run_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", checkpoint.path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
