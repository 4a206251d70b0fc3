"""Range partitioning with sampled boundaries, and global prefix sums built on it, using only DataFrame functions.

Unlike with `repartitionByRange`, the boundaries are sampled once and embedded in the query plan. A row's range is thus
an ordinary column: a window can partition by it without another shuffle, and it is stable across runs of the plan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starloom.llm.documents import let, materialize
from starloom.session import shuffle_partitions

_SAMPLES_PER_RANGE, _MOST_SAMPLES = 128, 1 << 21
_MAX_RANGES = 1 << 17


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array. Encoded as JSON, it reaches the JVM in one call and is constant-folded."""
    return F.from_json(
        F.lit(json.dumps(list(values), separators=(",", ":"))), "array<bigint>"
    )


def bisect(bounds: Column, n_bounds: int, key: Column) -> Column:
    """Binary search the ascending `bounds`, of length `n_bounds`, and return how many are at most `key`."""
    steps = F.array(*[F.lit(1 << bit) for bit in range(n_bounds.bit_length(), -1, -1)])

    def search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= value, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return let(key, search)


def with_range(df: DataFrame, key: Column) -> tuple[DataFrame, int]:
    """Add a `range` partition id that is non-decreasing in `key`. Return the DataFrame and the number of ranges.

    Keys must be short. Sampling affects only how evenly rows are distributed across the ranges.
    """
    row_count = df.count()
    target_ranges = min(
        shuffle_partitions(df.sparkSession),
        row_count // _SAMPLES_PER_RANGE,
        _MAX_RANGES,
    )
    stride = min(_SAMPLES_PER_RANGE, _MOST_SAMPLES // max(target_ranges, 1))
    sample = df.sample(target_ranges * stride / max(row_count, 1), seed=0).select(
        key.alias("key")
    )
    boundary_keys = F.filter(
        F.sort_array(F.collect_list("key")), lambda _, index: (index + 1) % stride == 0
    )
    bounds_json, n_bounds = (
        sample.agg(boundary_keys.alias("keys"))
        .select(F.to_json("keys"), F.size("keys"))
        .first()
    )
    bounds = F.from_json(F.lit(bounds_json), ArrayType(sample.schema["key"].dataType))
    return df.withColumn("range", bisect(bounds, n_bounds, key)), n_bounds + 1


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Compute exclusive integer prefix sums, ascending by `order_by` with nulls first and ties in input order.

    Returns a DataFrame and the grand totals. The DataFrame has three structs: `row` is the input row, and `own` and
    `before` hold the row's value and prefix sum for each of `amounts`. Only per-range totals are collected.
    """
    sort_keys = [*order_by, F.monotonically_increasing_id()]
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.struct(
            *[column.alias(f"by{index}") for index, column in enumerate(sort_keys)]
        ).alias("key"),
        F.struct(
            *[
                F.zeroifnull(amount).cast("long").alias(name)
                for name, amount in amounts.items()
            ]
        ).alias("own"),
    )
    ranged_df, n_ranges = with_range(
        materialize(keyed_df, "ordered-rows"), F.col("key")
    )
    values = F.col("own")
    totals_df = ranged_df.groupBy("range").agg(
        *[F.sum(values[name]).alias(name) for name in amounts]
    )
    totals = {row["range"]: row for row in totals_df.collect()}
    range_offsets = {
        name: list(
            accumulate(
                (
                    totals[index][name] if index in totals else 0
                    for index in range(n_ranges)
                ),
                initial=0,
            )
        )
        for name in amounts
    }

    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_cols = [
        (
            long_array(range_offsets[name])[F.col("range")]
            + F.sum(values[name]).over(window)
            - values[name]
        ).alias(name)
        for name in amounts
    ]
    result_df = ranged_df.repartitionById(n_ranges, "range").select(
        "row", "own", F.struct(*sum_cols).alias("before")
    )
    return result_df, {name: range_offsets[name][-1] for name in amounts}
