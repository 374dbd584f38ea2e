"""Shared ``foreachBatch`` runner for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    apply: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply(batch, name)`` for each micro-batch, checkpointing to the warehouse.

    A batch replayed after a restart has the same rows and the same name, and table writes are
    idempotent per batch name; together these give exactly-once semantics. ``every`` is the trigger
    interval (such as "5 minutes"). If omitted, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        apply(batch, f"{job}-{batch_id}")

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (warehouse.root / "streams" / job).uri)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
