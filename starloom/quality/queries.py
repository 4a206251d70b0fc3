"""Entry points that run the audits on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import TODAY
from starloom.operators.profiling import profile_columns
from starloom.plans.extracts import build_silver_sales, build_silver_tables
from starloom.plans.star import DerivedStar
from starloom.quality import checks, codes, deliveries, keys, records, sales
from starloom.sources.feeds import (
    CSV_RECORDS,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    PRODUCTS,
    SALES,
    SALES_DELTA,
    read_extracts,
)


def warehouse_checks(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the data quality checks on the silver tables and the star schema."""
    silver = build_silver_tables(spark, data_dir, today)
    return checks.warehouse_checks(silver, DerivedStar(silver))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added and removed in each archived file, relative to the previous delivery."""
    return deliveries.delivery_changes(read_extracts(spark, data_dir)[CSV_RECORDS])


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, blanks, padding, range and most frequent value."""
    extracts = read_extracts(spark, data_dir)
    return profile_columns({feed: extracts[feed] for feed in FEEDS}).drop("char_count")


def code_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of the coded columns, with the label that each maps to."""
    return codes.code_value_audit(read_extracts(spark, data_dir))


def gender_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often CRM and ERP agree on gender, and which value is chosen."""
    silver = build_silver_tables(spark, data_dir)
    return codes.gender_source_conflicts(silver[CUSTOMERS], silver[DEMOGRAPHICS])


def dropped_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records that the silver load drops, with the reason."""
    return records.dropped_customer_records(read_extracts(spark, data_dir)[CUSTOMERS])


def product_history_audit(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the products whose version history is ambiguous."""
    return records.product_history_audit(
        build_silver_tables(spark, data_dir)[PRODUCTS], today
    )


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often amounts and prices are repaired, and the impact on revenue."""
    return sales.sales_repair_audit(read_extracts(spark, data_dir)[SALES])


def sales_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the validity of the dates in both sales extracts."""
    extracts = read_extracts(spark, data_dir)
    return sales.sales_date_audit(
        {name: extracts[name] for name in (SALES, SALES_DELTA)}
    )


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate sales lines in the raw extract."""
    return sales.repeated_sales_lines(read_extracts(spark, data_dir)[SALES])


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines priced far from their product's median price."""
    return sales.price_outliers(build_silver_sales(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales across the bronze, silver and gold layers."""
    silver = build_silver_tables(spark, data_dir)
    return sales.layer_reconciliation(
        read_extracts(spark, data_dir)[SALES], silver[SALES], DerivedStar(silver)
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate lookup keys that cause join fan-out in gold."""
    return keys.join_key_audit(build_silver_tables(spark, data_dir))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product numbers, customer IDs and category codes that have no match in their lookup table."""
    return keys.orphan_key_audit(build_silver_tables(spark, data_dir))


def crm_erp_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer numbers that are missing from the CRM or one of the ERP feeds."""
    return keys.crm_erp_coverage(build_silver_tables(spark, data_dir))
