"""Build warehouse layers on demand from a directory of raw Parquet extracts, without storing them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import TODAY
from starloom.plans.silver import cleanse
from starloom.plans.star import DerivedStar
from starloom.sources.feeds import SALES, Tables, read_extracts


def build_silver_tables(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> Tables:
    """Build the silver tables from the extracts."""
    return cleanse(read_extracts(spark, data_dir), today)


def build_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver sales table from the extracts."""
    return build_silver_tables(spark, data_dir)[SALES]


def build_star_schema(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DerivedStar:
    """Build the star schema from the extracts."""
    return DerivedStar(build_silver_tables(spark, data_dir, today))
