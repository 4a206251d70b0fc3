"""Queries that run a streaming load to completion on a folder of extracts and read the result from its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental.products import ProductHistory
from starloom.jobs.records import count_records
from starloom.plans.extracts import build_star_schema
from starloom.sources.feeds import (
    CSV_RECORDS,
    CUSTOMER_DELTA,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SALES_DELTA,
    stream_extracts,
)
from starloom.sources.snapshots import create_scratch_tables
from starloom.streaming import loads


def stream_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV records into typed tables, and count the loaded and rejected records."""
    target = create_scratch_tables(spark)
    loads.stream_bronze_records(
        stream_extracts(spark, data_dir, CSV_RECORDS), target
    ).awaitTermination()
    return count_records(target.current())


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sales extracts into a cleansed table."""
    target = create_scratch_tables(spark)
    loads.stream_silver_sales(
        stream_extracts(spark, data_dir, SALES, SALES_DELTA), target
    ).awaitTermination()
    return target.read(SALES)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both customer extracts into a table of each customer's latest record."""
    target = create_scratch_tables(spark)
    raw = stream_extracts(spark, data_dir, CUSTOMERS, CUSTOMER_DELTA)
    loads.stream_latest_customers(raw, target).awaitTermination()
    return loads.read_latest_customers(target)


def stream_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the product versions into a history with validity ranges."""
    target = create_scratch_tables(spark)
    loads.stream_product_versions(
        stream_extracts(spark, data_dir, PRODUCTS), target
    ).awaitTermination()
    return ProductHistory(target).read()


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales into a fact table, looking up surrogate keys in static dimensions."""
    target = create_scratch_tables(spark)
    raw = stream_extracts(spark, data_dir, SALES)
    loads.stream_fact_sales(
        raw, build_star_schema(spark, data_dir), target
    ).awaitTermination()
    return target.read("fact_sales")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales into totals by order date and country."""
    target = create_scratch_tables(spark)
    raw = stream_extracts(spark, data_dir, SALES)
    loads.stream_daily_revenue(
        raw, build_star_schema(spark, data_dir), target
    ).awaitTermination()
    return loads.read_daily_revenue(target)
