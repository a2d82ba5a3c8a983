"""Start streaming jobs against file sinks with checkpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlens.sinks.tables import write_batch


def start_to_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the stream to a parquet table at ``path``.

    The file sink commits each micro-batch through its own log, so with a
    replayable source and ``checkpoint`` a restart neither loses nor repeats
    rows.  ``available_now`` consumes what has landed and stops.
    """
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch.

    Handlers must be idempotent per ``batch_id``: after a failure the last
    batch is replayed with the same id.
    """
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_writer(outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], str]]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that writes several outputs of one micro-batch.

    ``outputs`` maps a name to ``(select, path)``: ``select`` derives that
    output from the batch.  A batch that runs again after a failure writes only
    what is not complete yet; :func:`eventlens.sinks.tables.read_batches` reads
    each batch once.  The batch is persisted while its outputs are written,
    so it is computed once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for select, path in outputs.values():
                write_batch(select(batch), path, batch_id)
        finally:
            batch.unpersist()

    return handle
