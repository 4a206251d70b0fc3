"""Deduplication and validity ranges for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.skew import deterministic_columns, salt
from starloom.session import shuffle_partitions

# A hot key is split into salt buckets (`_share`), and only one row per bucket reaches the final single-task step.
_SHARES_PER_TASK, _MOST_SHARES = 4, 256


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, treating null as the greatest value.

    Ties go to the row that sorts first by `tie_break`, nulls last. It defaults to all other columns, so the result
    never depends on row order. Spark plans this top-1 query with a window group limit before the shuffle, so each
    input partition shuffles only one row per key.
    """
    tie_cols = _resolve_tie_break_columns(df, tie_break, [*keys, order_by])
    window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_first(order_by), *map(F.asc_nulls_last, tie_cols)
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def drop_one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop one arbitrary row per key. Intended for keys whose rows are exact duplicates."""
    salt_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_share").orderBy("_share")
    )
    final_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_lane").orderBy("_share")
    )
    return (
        df.withColumn("_share", _share(df))
        .withColumn("_lane", F.when(salt_row_number > 1, F.col("_share")))
        .withColumn("_place", final_row_number)
        .filter(F.isnotnull("_lane") | (F.col("_place") > 1))
        .drop("_share", "_lane", "_place")
    )


def close_validity_ranges(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Set `end` to the day before the key's next version starts, or null if that version is missing or undated.

    Versions are ordered by `start` and then `tie_break` (by default all other columns), nulls last.

    No task sorts all rows of a key. A version superseded on the same day ends the day before its own start, which
    can be determined within a salt bucket of that day's versions. Only the last version in each bucket enters the
    per-key window, so that window is bounded by the number of dates rather than the number of rows.
    """
    tie_cols = _resolve_tie_break_columns(df, tie_break, [*keys, start])
    sort_order = [F.asc_nulls_last(name) for name in [start, *tie_cols]]
    next_in_bucket = F.lead("_share").over(
        Window.partitionBy(*keys, start, "_share").orderBy(*sort_order)
    )
    next_start = F.lead(start).over(
        Window.partitionBy(*keys, "_lane").orderBy(*sort_order)
    )
    return (
        df.withColumn("_share", _share(df))
        .withColumn(
            "_lane", F.when(next_in_bucket.isNotNull(), F.hash(start, "_share"))
        )
        .withColumn(
            end,
            F.date_sub(
                F.when(F.isnull("_lane"), next_start).otherwise(F.col(start)), 1
            ),
        )
        .drop("_share", "_lane")
    )


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Return the versions with no end date, including future-dated ones."""
    return df.filter(F.isnull(end))


def _share(df: DataFrame) -> Column:
    """Build a salt that spreads distinct rows within an input partition, and duplicates from different partitions."""
    num_salts = min(
        _SHARES_PER_TASK * shuffle_partitions(df.sparkSession), _MOST_SHARES
    )
    return salt(num_salts, *deterministic_columns(df), F.spark_partition_id())


def _resolve_tie_break_columns(
    df: DataFrame, tie_break: Sequence[str] | None, exclude: Sequence[str]
) -> Sequence[str]:
    return (
        [name for name in df.columns if name not in exclude]
        if tie_break is None
        else tie_break
    )
