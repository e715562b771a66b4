"""Helpers for running streaming queries with exactly-once writes to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placard.sources.warehouse import KeyedTable, Table, Warehouse


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch of ``stream``, resuming from the checkpoint for ``name``.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Without one, it processes
    all available data and terminates. The checkpoint is stored in the warehouse to keep batch IDs in sync
    with the tables.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .foreachBatch(apply_batch)
        .trigger(**trigger)
        .start()
    )


def is_batch_pending(table: Table | KeyedTable, batch_id: int) -> bool:
    """Return whether ``table`` has yet to commit this batch. Spark replays the last batch after a crash."""
    last_batch_id = table.progress()
    return last_batch_id is None or last_batch_id < batch_id
