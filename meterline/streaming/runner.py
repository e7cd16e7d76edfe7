"""Start streaming queries that commit their micro-batches to tables.

On restart, Spark replays the unfinished batch with the same batch id. Tables skip idempotency keys
they have already committed, so each batch is applied exactly once. The checkpoint is stored in the
target folder because its batch ids are only meaningful to those tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterline.sources.table import Load


def start_stream(
    stream_df: DataFrame,
    target_path: str,
    name: str,
    apply_batch: Callable[[DataFrame, Load], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name`` for the tables under ``target_path``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data, in as many micro-batches as needed, and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target_path}/_checkpoints/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch(
                batch_df, Load(f"stream {name}", batch_id)
            )
        )
        .trigger(**trigger)
        .start()
    )
