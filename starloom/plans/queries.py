"""Queries that build the gold tables from a directory of extracts and preview each transformation step.

A preview applies one rule to its entire feed and shows raw and cleansed values side by side. Use it to trace how a
value was derived, or to see the effect of changing a rule.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.clock import LOAD_TIME, TODAY
from starloom.functions import codes, dates, keys, measures
from starloom.operators import history, numbering, rows
from starloom.operators.skew import find_hot_keys
from starloom.plans import gold, silver
from starloom.plans.extracts import (
    build_silver_sales,
    build_silver_tables,
    build_star_schema,
)
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    Tables,
    read_extracts,
)


def dim_customers(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Build the customer dimension."""
    return build_star_schema(spark, data_dir, today).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension of current product versions."""
    return build_star_schema(spark, data_dir).dim_products


def fact_sales(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Build the sales fact table."""
    return build_star_schema(spark, data_dir, today).fact_sales


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records with a non-null ID."""
    return rows.drop_null_keys(read_extracts(spark, data_dir)[CUSTOMERS], ["cst_id"])


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer."""
    return silver.latest_customer_records(read_extracts(spark, data_dir)[CUSTOMERS])


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer records with trimmed names."""
    return rows.trim_columns(
        read_extracts(spark, data_dir)[CUSTOMERS], silver.CUSTOMER_NAME_COLUMNS
    )


def decode_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each customer record's marital status code and its label."""
    return _preview(
        spark,
        data_dir,
        CUSTOMERS,
        ["cst_id", "cst_marital_status"],
        codes.decode_marital_status,
    )


def decode_gender_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each customer record's gender code and its label."""
    return _preview(
        spark, data_dir, CUSTOMERS, ["cst_id", "cst_gndr"], codes.decode_gender_code
    )


def decode_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each product version's product line code and its label."""
    return _preview(
        spark, data_dir, PRODUCTS, ["prd_id", "prd_line"], codes.decode_product_line
    )


def default_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each product version's cost before and after replacing null with 0."""
    return _preview(
        spark, data_dir, PRODUCTS, ["prd_id", "prd_cost"], measures.default_if_null, 0
    )


def split_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each product version's composite key split into category ID and product number."""
    category_id, product_number = keys.split_composite_key(F.col("prd_key"))
    products = read_extracts(spark, data_dir)[PRODUCTS]
    return products.select(
        "prd_id",
        "prd_key",
        category_id.alias("cat_id"),
        product_number.alias("product_number"),
    )


def close_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each raw product version with both its source and derived end dates."""
    products = read_extracts(spark, data_dir)[PRODUCTS]
    return history.close_validity_ranges(
        products, ["prd_key"], "prd_start_dt", "derived_end_dt"
    )


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed product versions that have no end."""
    return history.current_rows(
        build_silver_tables(spark, data_dir)[PRODUCTS], "prd_end_dt"
    )


def int_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sales line's three integer dates and their parsed values."""
    parsed_dates = [
        dates.int_to_date(F.col(name)).alias(f"cleansed_{name}") for name in SALES_DATES
    ]
    return read_extracts(spark, data_dir)[SALES].select(
        "sls_ord_num", *SALES_DATES, *parsed_dates
    )


def repair_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sales line's raw measures and its repaired amount."""
    return _preview_repair(spark, data_dir, measures.repair_amount)


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sales line's raw measures and its repaired price."""
    return _preview_repair(spark, data_dir, measures.repair_price)


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each ERP customer ID and the corresponding CRM customer number."""
    return _preview(
        spark,
        data_dir,
        DEMOGRAPHICS,
        ["cid"],
        keys.strip_prefix,
        silver.DEMOGRAPHICS_ID_PREFIX,
    )


def null_future_dates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Preview each ERP birth date and its cleansed value, which is null for dates on or after `today`."""
    return _preview(
        spark, data_dir, DEMOGRAPHICS, ["cid", "bdate"], dates.null_future_dates, today
    )


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each ERP gender and its normalized label."""
    return _preview(
        spark, data_dir, DEMOGRAPHICS, ["cid", "gen"], codes.normalize_gender
    )


def remove_separator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each ERP location ID and the corresponding CRM customer number."""
    return _preview(
        spark,
        data_dir,
        LOCATIONS,
        ["cid"],
        keys.remove_separator,
        silver.LOCATION_ID_SEPARATOR,
    )


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each ERP country and its normalized name."""
    return _preview(
        spark, data_dir, LOCATIONS, ["cid", "cntry"], codes.normalize_country
    )


def with_load_timestamp(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return the cleansed locations with a load timestamp column."""
    return rows.with_load_timestamp(
        build_silver_tables(spark, data_dir)[LOCATIONS],
        loaded_at,
        LOAD_TIMESTAMP_COLUMN,
    )


def join_demographics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the cleansed customers with their ERP birth dates and genders."""
    return _join_customers(
        build_silver_tables(spark, data_dir, today),
        DEMOGRAPHICS,
        gold.join_demographics,
    )


def join_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed customers with their ERP countries."""
    return _join_customers(
        build_silver_tables(spark, data_dir), LOCATIONS, gold.join_location
    )


def join_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleansed product versions with their ERP categories."""
    tables = build_silver_tables(spark, data_dir)
    return gold.join_category(tables[PRODUCTS], tables[CATEGORIES])


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each customer's CRM gender, ERP gender and the resolved value."""
    gender = codes.prefer_source(F.col("cst_gndr"), F.col("gen"))
    return join_demographics(spark, data_dir).select(
        "cst_id", "cst_gndr", "gen", gender.alias("gender")
    )


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed sales with columns renamed to their business names."""
    return rows.select_rename(build_silver_sales(spark, data_dir), gold.SALES_COLUMNS)


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed customers with surrogate keys assigned in ID order."""
    return numbering.assign_surrogate_key(
        build_silver_tables(spark, data_dir)[CUSTOMERS], ["cst_id"], "customer_key"
    )


def lookup_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed sales with the product key alongside the product number."""
    return gold.lookup_product_key(
        build_silver_sales(spark, data_dir), dim_products(spark, data_dir)
    )


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed sales with the customer key alongside the customer ID."""
    return gold.lookup_customer_key(
        build_silver_sales(spark, data_dir), dim_customers(spark, data_dir)
    )


def _join_customers(
    tables: Tables, feed: str, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    customers = tables[CUSTOMERS]
    erp_df = tables[feed]
    return join_fn(
        customers,
        erp_df,
        find_hot_keys(customers, "cst_key") | find_hot_keys(erp_df, "cid"),
    )


def _preview(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    columns: list[str],
    rule: Callable[..., Column],
    *rule_args: object,
) -> DataFrame:
    """Select `columns` from a feed and add a `cleansed` column by applying `rule` to the last one."""
    return read_extracts(spark, data_dir)[feed].select(
        *columns, rule(F.col(columns[-1]), *rule_args).alias("cleansed")
    )


def _preview_repair(
    spark: SparkSession, data_dir: str, repair: Callable[..., Column]
) -> DataFrame:
    raw_cols = silver.raw_measures()
    return read_extracts(spark, data_dir)[SALES].select(
        "sls_ord_num", *raw_cols, repair(*raw_cols).alias("cleansed")
    )
