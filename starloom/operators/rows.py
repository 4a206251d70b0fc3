"""Narrow, row-level transformations that never shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in the order of `column_mapping`, which maps new names to source names."""
    return df.select(*column_mapping.values()).toDF(*column_mapping)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of `keys` is null. Unlike `dropna`, this filter is pushed down to the file scan."""
    return df.filter(reduce(and_, [F.isnotnull(key) for key in keys]))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return df.withColumns({name: F.trim(name) for name in columns})


def with_load_timestamp(
    df: DataFrame, loaded_at: datetime, output_col: str
) -> DataFrame:
    """Append the load's wall-clock time as a column, independent of the session time zone."""
    return df.withColumn(
        output_col,
        F.lit(loaded_at.replace(tzinfo=None).isoformat()).cast("timestamp_ntz"),
    )


def union_all(dfs: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
