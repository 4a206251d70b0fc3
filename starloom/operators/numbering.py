"""Row numbers, ranks and running totals that never sort a table, or one of its groups, in a single task.

Each operator cuts the sort order into ranges of about equal size, called slices, and works within each slice. One
summary row per slice then tells the next what it has to add. The slices are pinned in between, because Spark
estimates range bounds afresh, and so differently, each time a plan is run.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.scratch import pin
from starloom.session import shuffle_partitions


def assign_surrogate_key(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend a gapless surrogate key starting at `first`, ascending by `order_by` with nulls last.

    Tied rows are numbered in arbitrary order, so `order_by` should leave only identical rows tied.
    """
    sort_order = [F.asc_nulls_last(column) for column in order_by]
    sorted_df = _with_slice_id(df, sort_order).sortWithinPartitions(*sort_order)
    numbered_df = pin(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id()), output_col
    )
    partition_stats = sorted(
        numbered_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 1)
    for partition_id, min_serial, row_count in partition_stats:
        offsets[partition_id] = first - min_serial
        first += row_count
    # JSON sends the offsets to the JVM in one call regardless of the partition count. The optimizer parses it once.
    key = (
        F.col("_serial")
        + F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    )
    return numbered_df.select(key.alias(output_col), *df.columns)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums within each group of `keys`, or over all rows if there are no keys.

    `totals` maps each output column to the expression to sum up to and including the current row; summing ones gives
    a row number. `previous` maps additional output columns to the source column to lag by one row.
    """
    previous = previous or {}
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_df = _repartition_by_slice(df, [*keys, *order_by]).withColumns(
        {"_place": F.row_number().over(local_window)}
        | {
            name: F.zeroifnull(F.sum(value).over(running_window))
            for name, value in totals.items()
        }
        | {name: F.lag(source).over(local_window) for name, source in previous.items()}
    )
    local_df = pin(local_df, "running-totals")

    last_rows = _last_row_per_slice(
        local_df,
        keys,
        [*totals, *[F.col(source).alias(name) for name, source in previous.items()]],
    )
    cross_partition_window = Window.partitionBy(*keys).orderBy("_slice")
    last_rows = last_rows.withColumns(
        {name: F.sum(name).over(cross_partition_window) for name in totals}
    )
    carry = F.col("_carry")
    return _with_carry(local_df, last_rows, keys).select(
        *df.columns,
        *[(F.col(name) + F.zeroifnull(carry[name])).alias(name) for name in totals],
        *[
            F.when(F.col("_place") == 1, carry[name]).otherwise(F.col(name)).alias(name)
            for name in previous
        ],
    )


def rank_from_top(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows by descending `value_col` within each group of `keys`. Ties share a rank, as in SQL `RANK`."""
    local_window = Window.partitionBy("_slice", *keys).orderBy(F.desc(value_col))
    local_df = _repartition_by_slice(df, [*keys, F.desc(value_col)]).withColumns(
        {
            "_place": F.row_number().over(local_window),
            output_col: F.rank().over(local_window),
        }
    )
    local_df = pin(local_df, output_col)

    # Tied rows may span several partitions. They all take the rank from the first of those partitions.
    cumulative_count = F.sum("_place").over(Window.partitionBy(*keys).orderBy("_slice"))
    offset_rank = F.col("_rows") - F.col("_place") + F.col(output_col)
    last_rows = _last_row_per_slice(local_df, keys, [value_col, output_col]).withColumn(
        "_rows", cumulative_count
    )
    last_rows = last_rows.withColumn(
        output_col, F.min(offset_rank).over(Window.partitionBy(*keys, value_col))
    )

    carry = F.col("_carry")
    tied_rank = F.when(F.col(value_col).eqNullSafe(carry[value_col]), carry[output_col])
    rank = F.coalesce(tied_rank, F.col(output_col) + F.zeroifnull(carry["_rows"]))
    return _with_carry(local_df, last_rows, keys).select(
        *df.columns, rank.alias(output_col)
    )


def _with_slice_id(df: DataFrame, sort_order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and add `_slice`. The input partition ID is the last range key, so even duplicates are split."""
    partitioned_df = df.withColumn("_input", F.spark_partition_id()).repartitionByRange(
        *sort_order, "_input"
    )
    return partitioned_df.select(*df.columns, F.spark_partition_id().alias("_slice"))


def _repartition_by_slice(
    df: DataFrame, sort_order: Sequence[Column | str]
) -> DataFrame:
    """Add `_slice` and keep one range partition per task. A window's hash partitioning would colocate several."""
    return _with_slice_id(df, sort_order).repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )


def _last_row_per_slice(
    local_df: DataFrame, keys: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Return each partition's last row with the next partition's ID. Only that row's group can continue there."""
    last_rows = local_df.groupBy("_slice").agg(
        F.max(F.struct(*keys, "_place", *columns)).alias("_last")
    )
    return last_rows.select(
        "_slice",
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_next"),
        "_last.*",
    )


def _with_carry(
    local_df: DataFrame, last_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the previous partition's last row as `_carry` to rows in its group. Broadcasts one row per partition."""
    carry = F.col("_carry")
    join_condition = [
        F.col("_slice") == carry["_next"],
        *[F.col(key).eqNullSafe(carry[key]) for key in keys],
    ]
    return local_df.join(
        F.broadcast(last_rows.select(F.struct("*").alias("_carry"))),
        join_condition,
        "left",
    )
