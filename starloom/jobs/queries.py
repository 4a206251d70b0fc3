"""Run each load job on a directory of extracts in a temporary warehouse, and read back the stored results."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import LOAD_TIME, RETENTION_CUTOFF
from starloom.jobs import export, records
from starloom.jobs.deliveries import load_deliveries
from starloom.jobs.erasure import erase_inactive
from starloom.jobs.quarantine import load_sales_with_quarantine
from starloom.jobs.warehouse import create_temp_warehouse
from starloom.operators.rows import with_load_timestamp
from starloom.plans.extracts import build_silver_tables, build_star_schema
from starloom.scratch import pin
from starloom.sources import catalog
from starloom.sources.feeds import (
    CATEGORIES,
    CSV_RECORDS,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    QUARANTINE,
    SALES,
    SALES_DELTA,
    check_extract_columns,
    read_extracts,
)
from starloom.sources.snapshots import create_scratch_tables


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feeds against the bronze schemas, create the layers, and list the twelve empty tables' columns."""
    check_extract_columns(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.create_layers()
    return warehouse.describe()


def define_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the bronze tables, load each from its extract, and list their columns and row counts from the catalog."""
    warehouse = create_temp_warehouse(spark)
    extracts = read_extracts(spark, data_dir)
    warehouse.bronze.define_tables()
    warehouse.bronze.full_refresh({feed: extracts[feed] for feed in FEEDS})
    return warehouse.describe("bronze")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales into bronze, then overwrite them with the next extract. Only that extract's rows remain."""
    bronze = create_temp_warehouse(spark).bronze
    extracts = read_extracts(spark, data_dir)
    bronze.full_refresh({SALES: extracts[SALES]})
    bronze.full_refresh({SALES: extracts[SALES_DELTA]})
    return bronze.tables()[SALES]


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product versions in bronze and read them back through the catalog."""
    warehouse = create_temp_warehouse(spark)
    warehouse.bronze.full_refresh({PRODUCTS: read_extracts(spark, data_dir)[PRODUCTS]})
    return warehouse.scan("bronze", PRODUCTS)


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current products as a temporary view, and count them by category in SQL."""
    catalog.publish_view(
        build_star_schema(spark, data_dir).product_attributes(), "current_products"
    )
    return spark.sql(
        "SELECT category, subcategory, count(*) AS product_count FROM current_products GROUP BY ALL"
    )


def load_bronze_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived deliveries, and return the load status and bronze row counts after each."""
    return load_deliveries(
        create_temp_warehouse(spark), read_extracts(spark, data_dir)[CSV_RECORDS]
    )


def validate_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every archived record that would fail a bronze load, with its rejection reason."""
    target = create_scratch_tables(spark)
    target.replace(
        {
            QUARANTINE: records.get_rejected_records(
                read_extracts(spark, data_dir)[CSV_RECORDS]
            )
        }
    )
    return target.read(QUARANTINE)


def read_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived records into one typed table per feed and a quarantine table, and return the typed rows."""
    target = create_scratch_tables(spark)
    target.replace(records.route_records(read_extracts(spark, data_dir)[CSV_RECORDS]))
    return records.union_typed_rows(target.current())


def silver_customers(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Reload the latest cleansed record of each customer."""
    return _reload_silver_table(spark, data_dir, CUSTOMERS, loaded_at)


def silver_products(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Reload the cleansed product versions with their validity ranges."""
    return _reload_silver_table(spark, data_dir, PRODUCTS, loaded_at)


def silver_sales(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Reload the sales lines with parsed dates and corrected amounts and prices."""
    return _reload_silver_table(spark, data_dir, SALES, loaded_at)


def silver_demographics(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Reload the ERP's birth dates and genders."""
    return _reload_silver_table(spark, data_dir, DEMOGRAPHICS, loaded_at)


def silver_locations(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Reload the ERP's customer countries."""
    return _reload_silver_table(spark, data_dir, LOCATIONS, loaded_at)


def silver_categories(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Reload the ERP's product categories."""
    return _reload_silver_table(spark, data_dir, CATEGORIES, loaded_at)


def quarantine_sales(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Load both sales extracts without failing on invalid data, and return the quarantined lines."""
    extracts = read_extracts(spark, data_dir)
    target = create_scratch_tables(spark)
    load_sales_with_quarantine(
        extracts[SALES].unionByName(extracts[SALES_DELTA]), target, loaded_at
    )
    return target.read(QUARANTINE)


def export_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema, and summarize each order year from the exported tables."""
    target = create_scratch_tables(spark)
    export.export_star(build_silver_tables(spark, data_dir), target)
    return export.yearly_coverage(export.read_star(target))


def _reload_silver_table(
    spark: SparkSession, data_dir: str, feed: str, loaded_at: datetime
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    cleansed_df = build_silver_tables(spark, data_dir, loaded_at.date())[feed]
    warehouse.silver.full_refresh(
        {feed: with_load_timestamp(cleansed_df, loaded_at, LOAD_TIMESTAMP_COLUMN)}
    )
    return warehouse.silver.tables()[feed].drop(LOAD_TIMESTAMP_COLUMN)
