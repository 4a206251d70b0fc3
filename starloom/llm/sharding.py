"""Split a corpus into contiguous shards of nearly equal byte size, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import text_or_empty
from starloom.llm.ranges import prefix_sums

# Storage overhead per record: an 8-byte id and an 8-byte length.
RECORD_OVERHEAD = 16


def record_bytes() -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus the per-record overhead."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a consecutive zero-based index within the shard.

    Rows are sorted by `order_by` and their cumulative size is split into equal ranges. Each row is assigned to the
    range containing its midpoint, so no shard deviates from the target size by more than the largest row. `size`
    defaults to `record_bytes`; null and negative sizes are treated as 0.

    Nulls sort first. Tied and duplicate rows each get a slot, in input order. Shards can be empty if there are too few
    rows or one row spans several ranges. Existing `shard` and `slot` columns are replaced. Empty input returns an
    empty result.
    """
    if num_shards < 1:
        raise ValueError(f"At least one shard is needed, not {num_shards}")
    measures = {
        "bytes": record_bytes() if size is None else F.greatest(size, F.lit(0)),
        "rows": F.lit(1),
    }
    cumulative, totals = prefix_sums(df, [F.col(name) for name in order_by], measures)

    doubled_midpoint = (2 * F.col("before.bytes") + F.col("own.bytes")).cast(
        "decimal(20, 0)"
    )
    shard_idx = F.call_function(
        "div",
        doubled_midpoint * num_shards,
        F.lit(2 * max(totals["bytes"], 1)).cast("decimal(20, 0)"),
    )
    sharded = cumulative.withColumn(
        "shard", F.least(shard_idx, F.lit(num_shards - 1)).cast("int")
    )
    # One row per shard, so small enough to broadcast.
    shard_offsets = sharded.groupBy("shard").agg(F.min("before.rows").alias("first"))
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    slot = F.col("before.rows") - F.col("first")
    return sharded.join(F.broadcast(shard_offsets), "shard").select(
        *passthrough_cols, "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write one Parquet file per shard, in slot order, under `path/shard=N`. Fails if `path` exists."""
    sharded = (
        assign_shards(docs, num_shards)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "slot")
    )
    sharded.write.partitionBy("shard").parquet(path)
