"""Pass/fail data quality checks that a scheduler can gate reports on. The audits show the underlying rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN
from starloom.operators.rows import union_all
from starloom.plans.star import Star
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Tables,
)


@dataclass(frozen=True)
class Check:
    """A data quality check: a SQL aggregate that counts failing rows, and the fraction of rows allowed to fail."""

    name: str
    failed_rows: str
    tolerance: float = 0.0


def condition_check(name: str, failure_condition: str, tolerance: float = 0.0) -> Check:
    """Build a check that counts rows matching the SQL predicate `failure_condition` as failures."""
    return Check(name, f"count_if({failure_condition})", tolerance)


def uniqueness_check(key: str, tolerance: float = 0.0) -> Check:
    """Build a check that counts duplicates (all but one row per non-null key) as failures."""
    return Check(f"repeated_{key}", f"count({key}) - count(DISTINCT {key})", tolerance)


# Zero-tolerance checks are invariants of the loads. The others monitor source data, where some bad rows are expected.
CHECKS: dict[str, Sequence[Check]] = {
    CUSTOMERS: (
        uniqueness_check("cst_id"),
        condition_check("no_id", "cst_id IS NULL"),
        condition_check(
            "padded_name",
            "cst_firstname <> trim(cst_firstname) OR cst_lastname <> trim(cst_lastname)",
        ),
        condition_check("undated", "cst_create_date IS NULL", 0.05),
        condition_check(
            "unknown_marital_status", f"cst_marital_status = '{UNKNOWN}'", 0.1
        ),
    ),
    PRODUCTS: (
        condition_check("no_cost", "prd_cost <= 0", 0.05),
        condition_check("ends_before_start", "prd_end_dt < prd_start_dt", 0.05),
        condition_check("unknown_line", f"prd_line = '{UNKNOWN}'", 0.1),
    ),
    SALES: (
        condition_check("undated", "sls_order_dt IS NULL", 0.02),
        condition_check(
            "shipped_or_due_before_order",
            "least(sls_ship_dt, sls_due_dt) < sls_order_dt",
            0.02,
        ),
        condition_check("no_amount", "sls_sales IS NULL", 0.02),
        condition_check(
            "amount_is_not_quantity_times_price",
            "sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price",
            0.02,
        ),
    ),
    DEMOGRAPHICS: (
        uniqueness_check("cid", 0.02),
        condition_check("no_birthdate", "bdate IS NULL", 0.1),
    ),
    LOCATIONS: (
        uniqueness_check("cid", 0.02),
        condition_check("unknown_country", f"cntry = '{UNKNOWN}'", 0.1),
    ),
    CATEGORIES: (uniqueness_check("id", 0.05),),
    "dim_customers": (
        uniqueness_check("customer_key"),
        uniqueness_check("customer_id", 0.05),
        condition_check("no_location", "country IS NULL", 0.1),
    ),
    "dim_products": (
        uniqueness_check("product_key"),
        uniqueness_check("product_number", 0.05),
        condition_check(
            "unlisted_category", "category_id IS NOT NULL AND category IS NULL", 0.1
        ),
    ),
    "fact_sales": (
        condition_check("no_customer", "customer_key IS NULL", 0.05),
        condition_check("no_product", "product_key IS NULL", 0.05),
    ),
}


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks in a single pass and return one row per check. An empty table fails every check."""
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.expr(check.failed_rows).alias("failed_rows"),
            F.lit(check.tolerance).alias("tolerance"),
        )
        for check in checks
    ]
    failure_rate = F.try_divide("failed_rows", "row_count")
    return (
        df.agg(
            F.array(*result_structs).alias("outcomes"), F.count("*").alias("row_count")
        )
        .select(F.inline("outcomes"), "row_count")
        .select(
            "check_name",
            "row_count",
            "failed_rows",
            failure_rate.alias("failed_share"),
            "tolerance",
        )
        .withColumn(
            "passed",
            F.coalesce(F.col("failed_share") <= F.col("tolerance"), F.lit(False)),
        )
    )


def warehouse_checks(
    silver: Tables, star: Star, checks: Mapping[str, Sequence[Check]] = CHECKS
) -> DataFrame:
    """Run the checks on the silver tables and the star schema, and return one row per table and check."""
    tables = {
        name: silver[name] if name in FEEDS else getattr(star, name) for name in checks
    }
    return union_all(
        [
            run_checks(df, checks[name]).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ]
    )
