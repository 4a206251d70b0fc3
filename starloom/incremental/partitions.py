"""Determine which partitions of a stored table a merge must rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.sources.snapshots import PartitionValue


def get_partition_values(df: DataFrame, column: str) -> list[PartitionValue]:
    """Collect the distinct values of a month or year partition column."""
    return [value for (value,) in df.select(column).distinct().collect()]
