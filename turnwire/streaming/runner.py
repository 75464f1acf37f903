"""Helpers for running a batch job on each micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from turnwire.sinks.warehouse import Warehouse


def has_started(warehouse: Warehouse, name: str) -> bool:
    """Return whether the stream has a checkpoint in this warehouse, meaning it may already have consumed input."""
    return warehouse.has_path(f"stream_progress/{name}")


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    warehouse: Warehouse,
    name: str,
    poll_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``process_batch`` must be idempotent because a micro-batch may be replayed after a failure.
    """
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"stream_progress/{name}"))
        .trigger(**trigger)
        .start()
    )
