"""Incremental jobs that run on a directory of extracts, applying the initial load and the delta to scratch tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import TODAY
from starloom.incremental import history, restatement
from starloom.incremental.compaction import compact_merged_tables
from starloom.incremental.customers import CustomerTable
from starloom.incremental.keys import KeyedSales, customer_keys, product_keys
from starloom.incremental.products import ProductHistory, apply_corrections
from starloom.incremental.sales import SalesTable
from starloom.incremental.star import IncrementalStar
from starloom.plans.extracts import build_silver_sales, build_silver_tables
from starloom.plans.gold import dim_products
from starloom.plans.silver import silver_products, standardize_products
from starloom.session import run_concurrently
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMER_DELTA,
    CUSTOMERS,
    DELTAS,
    ERP_FEEDS,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
    Tables,
    read_extracts,
)
from starloom.sources.snapshots import TableSet, create_scratch_tables


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer delta and return all customers with their merge action."""
    extracts = read_extracts(spark, data_dir)
    table = CustomerTable(create_scratch_tables(spark))
    table.load(extracts[CUSTOMERS])
    table.merge(extracts[CUSTOMER_DELTA])
    return table.read()


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the product delta and return the product history."""
    extracts = read_extracts(spark, data_dir)
    table = ProductHistory(create_scratch_tables(spark))
    table.load(extracts[PRODUCTS])
    table.merge(extracts[PRODUCT_DELTA])
    return table.read()


def merge_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sales delta and return all sales lines."""
    return _build_merged_sales(spark, data_dir, with_summary=False).lines()


def update_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sales delta and return the summary by month and product."""
    return _build_merged_sales(spark, data_dir, with_summary=True).summary()


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the merged customers, products and sales to their latest version and return row and file counts."""
    extracts = read_extracts(spark, data_dir)
    store = create_scratch_tables(spark)
    tables = {
        CUSTOMERS: CustomerTable(store),
        PRODUCTS: ProductHistory(store),
        SALES: SalesTable(store),
    }
    for feed, table in tables.items():
        table.load(extracts[feed])
        table.merge(extracts[DELTAS[feed]])
    return compact_merged_tables(TableSet(spark, store.root))


def merge_star(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Merge the deltas into the star schema and return each sale with its stable keys and dimension attributes."""
    star = IncrementalStar(_build_merged_star(spark, data_dir, today)).read()
    return star.lines(
        "customer_key",
        "customer_id",
        "country",
        "product_key",
        "product_number",
        "category",
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Break down the revenue change from merging the deltas by month, country, category and cause."""
    store = _build_merged_star(spark, data_dir, today)
    return restatement.revenue_restatement(store.at(1), store.current())


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable key of each customer in either extract, with the key a full renumbering would assign."""
    extracts = read_extracts(spark, data_dir)
    keys = customer_keys(create_scratch_tables(spark))
    for feed in (CUSTOMERS, CUSTOMER_DELTA):
        keys.extend(extracts[feed].select("cst_id"))
    return keys.compare_with_renumbering()


def stable_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable key of each product number in either extract, with the key a full renumbering would assign."""
    extracts = read_extracts(spark, data_dir)
    keys = product_keys(create_scratch_tables(spark))
    for feed in (PRODUCTS, PRODUCT_DELTA):
        keys.extend(standardize_products(extracts[feed]).select("prd_key"))
    return keys.compare_with_renumbering()


def backfill_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines whose customer key is backfilled from the customer delta."""
    extracts = read_extracts(spark, data_dir)
    store = create_scratch_tables(spark)
    keys = customer_keys(store)
    sales = KeyedSales(store)
    keys.extend(extracts[CUSTOMERS].select("cst_id"))
    sales.load(build_silver_sales(spark, data_dir), keys.read())
    keys.extend(extracts[CUSTOMER_DELTA].select("cst_id"))
    sales.backfill(keys.read())
    backfilled = sales.read().filter("backfilled")
    return backfilled.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_sales",
        "customer_key",
    )


def product_dimension_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product dimension before and after applying the product delta."""
    extracts = read_extracts(spark, data_dir)
    before = extracts[PRODUCTS]
    after = apply_corrections(extracts[PRODUCTS], extracts[PRODUCT_DELTA])
    old, new = run_concurrently(
        spark,
        lambda: dim_products(silver_products(before), extracts[CATEGORIES]),
        lambda: dim_products(silver_products(after), extracts[CATEGORIES]),
    )
    return history.product_dimension_diff(old, new)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from the initial and delta extracts."""
    extracts = read_extracts(spark, data_dir)
    return history.customer_history(
        extracts[CUSTOMERS].unionByName(extracts[CUSTOMER_DELTA])
    )


def sales_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's CRM marital status and gender as of the order date."""
    return history.sales_at_customer_version(
        build_silver_sales(spark, data_dir), customer_history(spark, data_dir)
    )


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the product cost as of the order date."""
    silver = build_silver_tables(spark, data_dir)
    return history.sales_at_product_version(silver[SALES], silver[PRODUCTS])


def _build_merged_star(spark: SparkSession, data_dir: str, today: date) -> TableSet:
    extracts = read_extracts(spark, data_dir)
    store = create_scratch_tables(spark)
    IncrementalStar(store).load(extracts, today)
    IncrementalStar(store).merge(
        Tables(lambda feed: extracts[DELTAS[feed]]), erp_feeds=ERP_FEEDS, as_of=today
    )
    return store


def _build_merged_sales(
    spark: SparkSession, data_dir: str, with_summary: bool
) -> SalesTable:
    extracts = read_extracts(spark, data_dir)
    table = SalesTable(create_scratch_tables(spark))
    table.load(extracts[SALES], with_summary)
    table.merge(extracts[SALES_DELTA])
    return table
