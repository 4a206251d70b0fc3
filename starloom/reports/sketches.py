"""Approximate aggregations using bounded-size sketches, for reports that don't need exact results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.rows import drop_null_keys
from starloom.operators.skew import salt
from starloom.plans.star import Star
from starloom.reports.orders import order_summary

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# These limits on tracked and reported values per sketch keep each count's error within 0.04% of the row count.
_TRACKED_VALUES, _REPORTED_VALUES = 20_000, 4_000
# Merge the per-partition sketches across this many tasks rather than in a single one.
_MERGE_BUCKETS = 256


def monthly_buyer_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month, to be stored and merged later."""
    return (
        drop_null_keys(
            star.lines("category", "customer_key"), ["customer_key", "order_date"]
        )
        .groupBy("category", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.hll_sketch_agg("customer_key", _REGISTER_BITS).alias("buyers"))
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per category by merging the monthly sketches."""
    month = F.col("order_month")
    periods = F.create_map(
        F.lit("month"),
        month,
        F.lit("year"),
        F.trunc(month, "year"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select(
            "category", F.explode(periods).alias("grain", "period_start"), "buyers"
        )
        .groupBy("category", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"))
    )


def order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate the given percentiles of order value for each order year."""
    quantiles = F.percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    by_year = (
        order_summary(sales)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )
    )
    exploded = by_year.select(
        "order_year",
        "order_count",
        F.explode("values").alias("percent_point", "order_value"),
    )
    return exploded.select("order_year", "percent_point", "order_count", "order_value")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values estimated to occur in at least `min_share` of the rows. Scans once and shuffles only sketches."""

    def build_top_k_agg(name: str) -> Column:
        top_k = F.call_function(
            "approx_top_k", F.col(name), F.lit(_REPORTED_VALUES), F.lit(_TRACKED_VALUES)
        )
        top_k_strings = top_k.cast("array<struct<key: string, n: bigint>>")
        return F.struct(F.lit(name).alias("column_name"), top_k_strings.alias("top"))

    salted_groups = df.withColumn("_lane", salt(_MERGE_BUCKETS)).groupBy("_lane")
    return (
        salted_groups.agg(
            F.count("*").alias("size"),
            F.array(*map(build_top_k_agg, columns)).alias("columns"),
        )
        .select(F.sum("size").over(Window.partitionBy()).alias("size"), "columns")
        .select("size", F.inline("columns"))
        .select("size", "column_name", F.inline("top"))
        .groupBy("size", "column_name", F.col("key").alias("key_value"))
        .agg(F.sum("n").alias("line_estimate"))
        .filter(
            F.isnotnull("key_value")
            & (F.col("line_estimate") >= F.col("size") * min_share)
        )
        .drop("size")
    )
