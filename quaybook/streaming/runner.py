"""Run a function on each micro-batch of a stream, with checkpoints stored in the lake."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quaybook.plans.lake import Lake
from quaybook.runtime.scratch import scratch_scope


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Lake, DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(lake, batch_df, batch_number)` on each micro-batch as worker `name`.

    `every` is the trigger interval, such as "1 minute". By default, the query processes all available data and
    stops. Restarting under the same name resumes from the checkpoint. For an aggregation, each batch contains
    only the updated rows.
    """

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(replace(lake, worker=name), batch_df, batch_number)

    checkpoint_path = f"{lake.root}/streams/{name}"
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
