"""Materialize the star schema so that reports avoid recomputing the fact view's joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.skew import repartition_by_input_size
from starloom.plans.star import DerivedStar, Star, StoredStar
from starloom.session import run_concurrently
from starloom.sources.feeds import Tables
from starloom.sources.snapshots import TableSet


def export_star(silver: Tables, target: TableSet) -> None:
    """Atomically overwrite the fact table and both dimensions. The fact table is partitioned by `order_year`.

    Surrogate keys are generated once per dimension and reused in the fact table, so they always match.
    """
    star = DerivedStar(silver)
    fact_df = star.fact_sales.withColumn("order_year", F.year("order_date"))
    with target.change() as txn:
        run_concurrently(
            target.spark,
            lambda: txn.replace("fact_sales", fact_df, partition_by="order_year"),
            lambda: txn.replace("dim_customers", star.dim_customers),
            lambda: txn.replace("dim_products", star.dim_products),
        )


def read_star(source: TableSet) -> StoredStar:
    """Read the latest exported star schema."""
    snapshot = source.current()
    return StoredStar(
        snapshot.read("dim_customers"),
        snapshot.read("dim_products"),
        snapshot.read("fact_sales"),
    )


def yearly_coverage(star: Star) -> DataFrame:
    """Return line count, revenue and distinct counts of matched customers and products per order year."""
    return (
        repartition_by_input_size(
            star.lines("customer_id", "product_number"), "customer_id", "order_date"
        )
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("line_count"),
            total("sales_amount").alias("revenue"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("product_number").alias("product_count"),
        )
    )
