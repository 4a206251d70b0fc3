"""An exactly-once streaming sink for versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.scratch import temporary_pins
from starloom.sources.snapshots import Transaction, TableSet


def start_stream(
    df: DataFrame,
    target: TableSet,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch and commit its writes as one version of `target`.

    Without a trigger `interval` such as "1 minute", the query processes the available data and stops. Restarting
    on the same target resumes from the checkpoint. After a crash Spark replays the last batch. The batch ID is
    committed atomically with the data, so a committed batch is skipped and an uncommitted one is safe to retry.

    The target tables are the only state, so there is no watermark and late data is never dropped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > target.current().notes.get("batch_id", -1):
            with temporary_pins(target.spark), target.change() as txn:
                process_batch(txn, batch_df)
                txn.notes["batch_id"] = batch_id

    writer = df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{target.root}/_progress"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
