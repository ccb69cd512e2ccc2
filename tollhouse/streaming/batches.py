"""Exactly-once micro-batch writes from a stream to batch tables."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from tollhouse.sources.tables import Table

# PySpark starts its foreachBatch callback server lazily, and that initialization is not thread-safe.
_callback_setup_lock = threading.Lock()


def apply_new_batches(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each available micro-batch not yet committed, then stop.

    ``process_batch`` must end with a write to ``table`` that passes ``last_batch=batch_id``. Spark replays a
    batch if a run stops between that write and the checkpoint; the stored ID is used to skip the replay.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            process_batch(batch_df, batch_id)

    with _callback_setup_lock:
        writer = stream_df.writeStream.foreachBatch(process_if_uncommitted)
    checkpoint = table.location / "checkpoint"
    writer.option("checkpointLocation", checkpoint.path).trigger(
        availableNow=True
    ).start().awaitTermination()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    return batch_id <= last_batch(table)


def last_batch(table: Table) -> int:
    """Return the ID of the last batch committed to the table, or -1 if there is none."""
    return table.get_property("last_batch", -1)
