"""Exact order statistics, computed from value counts rather than from sorted rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import integer_divide
from starloom.operators.numbering import running_totals
from starloom.scratch import pin


def lower_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Return the lower median of the 32-bit integer `value_col` for each key. Keys and values must be non-null.

    Values are bucketed by their upper 16 bits. One window finds the bucket containing the median and a second finds
    the value within it, so neither processes more than 65,536 rows per key.
    """
    count = F.col("_count")
    counts = pin(
        df.groupBy(key, value_col).agg(F.count("*").alias("_count")), "value-counts"
    )
    counts = counts.withColumn("_band", F.shiftright(value_col, 16))

    key_window = Window.partitionBy(key)
    preceding_count = F.sum(count).over(key_window.orderBy("_band")) - count
    median_buckets = (
        counts.groupBy(key, "_band")
        .agg(F.sum(count).alias("_count"))
        .withColumn(
            "_position",
            F.shiftright(F.sum(count).over(key_window) + 1, 1) - preceding_count,
        )
        .filter(F.col("_position").between(1, count))
        .drop("_count")
    )
    return (
        counts.join(median_buckets, [key, "_band"])
        .withColumn(
            "_reached",
            F.sum(count).over(Window.partitionBy(key, "_band").orderBy(value_col)),
        )
        .filter(
            F.col("_position").between(F.col("_reached") - count + 1, F.col("_reached"))
        )
        .select(key, F.col(value_col).alias(output_col))
    )


def quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each row from 1 to `levels` on several non-null integer measures. Higher values score higher.

    The score is 1 + floor(`levels` * fraction of rows with a smaller value), so equal values get equal scores.
    Only the lower bound of each score is collected to the driver; the rows themselves are never sorted.
    `df` is scanned three times and should be pinned.
    """
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    counts = values.groupBy("measure", "value").count()
    counts = running_totals(counts, ["measure"], ["value"], {"reached": F.col("count")})
    level = 1 + integer_divide(
        (F.col("reached") - F.col("count")) * levels, F.lit(max(df.count(), 1))
    )
    bounds_desc = sorted(
        counts.groupBy("measure", level).agg(F.min("value")).collect(), reverse=True
    )

    def score(index: int, value: Column) -> Column:
        return F.coalesce(
            *[
                F.when(value >= bound, n)
                for measure, n, bound in bounds_desc
                if measure == index
            ],
            F.lit(1),
        )

    return df.withColumns(
        {
            name: score(index, value)
            for index, (name, value) in enumerate(measures.items())
        }
    )
