"""Data skew utilities: hot key detection, salting and repartitioning."""

from __future__ import annotations

import math
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import broadcast_threshold, input_bytes, shuffle_partitions

# Maps each profiled column to its hot values and their approximate row counts.
HotKeys = dict[str, dict[object, int]]

# SQL expression that distinguishes even duplicate rows in a Parquet scan, without reading any data column.
ROW_POSITION_HASH_SQL = "xxhash64(_metadata.file_name, _metadata.row_index)"

# A key is hot if it holds at least 1/N of the rows, where N is twice the shuffle partition count, clamped to these
# bounds. Less frequent keys are left to adaptive query execution, which limits the number of hot keys.
_FEWEST_PARTS, _MOST_PARTS = 16, 500
# Inputs above this size are sampled, falling back to exact counts if the sample has too few rows.
_EXACT_PROBE_BYTES = 1 << 28
_PROBE_FRACTION = 0.02
_ENOUGH_PROBED_ROWS = 50_000
# Target on-disk bytes per aggregation task (roughly 100x larger in memory), and the maximum task count.
_TASK_BYTES, _MOST_TASKS = 1 << 22, 1 << 16
# The planner estimates at least this many bytes for a table of unknown size.
_UNKNOWN_BYTES = 1 << 62


def salt(num_salts: int | Column, *by: str | Column) -> Column:
    """Return a salt in the range [0, `num_salts`) that is stable across task retries.

    Hashing `by` splits a key regardless of how its rows are partitioned and allows predicate pushdown. Without `by`,
    the input partition ID is used, which can separate even duplicate rows but blocks pushdown.
    """
    return F.pmod(
        F.xxhash64(*by) if by else F.spark_partition_id(), F.lit(num_salts)
    ).cast("int")


def compute_salt_count(rows: int) -> int:
    """Return the number of salts for a key with the given row count, as a power of two.

    Using roughly the square root balances rows per salt against replication of the other join side. Smaller keys get
    more than that, because a handful of salts would be distributed unevenly across tasks.
    """
    return 1 << max(math.isqrt(rows - 1), min(rows // 8, 127)).bit_length()


def null_safe_isin(key: Column, values: Collection) -> Column:
    """Check whether `key` is in `values`, which may include null. The result is never null."""
    return F.when(key.isNull(), None in values).otherwise(
        key.isin([value for value in values if value is not None])
    )


def deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are safe to salt on. Float sums and collected lists can change on task retry."""
    return [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search(r"\b(double|float|array|map|variant)\b", dtype)
    ]


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the combined size of the source tables of `rows` is within Spark's broadcast threshold."""
    return input_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def repartition_by_input_size(rows: DataFrame, *by: str | Column) -> DataFrame:
    """Hash-partition `rows` on `by`, scaling the partition count with the size of the source tables.

    A partial aggregation holds every group and distinct value seen by its task. Spark sizes that task by compressed
    bytes, which can amount to many millions of rows.
    """
    size_bytes = input_bytes(rows)
    if not _TASK_BYTES < size_bytes < _UNKNOWN_BYTES:
        return rows
    num_partitions = max(
        size_bytes // _TASK_BYTES + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(min(num_partitions, _MOST_TASKS), *by)


def find_hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Find the values of each column, including null, that would each fill at least half a shuffle partition.

    All columns are profiled in one pass, and small tables are skipped. Counts are exact unless a sample is large
    enough to be reliable. The result only affects how a join is distributed, never which rows take part in it.
    """
    keys_df = rows.select(*columns)
    if is_broadcastable(keys_df):
        return {name: {} for name in columns}
    max_hot_keys = min(
        max(2 * shuffle_partitions(rows.sparkSession), _FEWEST_PARTS), _MOST_PARTS
    )
    grouping_column = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in columns]
    ).alias("_column")
    for fraction in (
        (_PROBE_FRACTION, 1.0) if input_bytes(keys_df) > _EXACT_PROBE_BYTES else (1.0,)
    ):
        groups = keys_df.sample(fraction, seed=0).groupingSets(
            [[], *[[name] for name in columns]], *columns
        )
        counts_df = groups.agg(grouping_column, F.count("*").alias("_rows"))
        top_groups = counts_df.orderBy(F.desc("_rows")).take(
            1 + max_hot_keys * len(columns)
        )
        # The largest group's count equals the grand total.
        sample_size = top_groups[0]["_rows"] if top_groups else 0
        if sample_size >= _ENOUGH_PROBED_ROWS:
            break
    hot_groups = [
        group
        for group in top_groups
        if group["_rows"] * max_hot_keys >= sample_size and group["_rows"] > 1
    ]
    return {
        name: {
            group[name]: round(group["_rows"] / fraction)
            for group in hot_groups
            if group["_column"] == name
        }
        for name in columns
    }
