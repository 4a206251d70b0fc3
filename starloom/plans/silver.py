"""The silver layer: one cleansed table per feed. Only customer cleansing can drop rows."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import codes
from starloom.functions.dates import (
    has_eight_characters,
    int_to_date,
    null_future_dates,
)
from starloom.functions.keys import remove_separator, split_composite_key, strip_prefix
from starloom.functions.measures import (
    default_if_null,
    overflows,
    repair_amount,
    repair_price,
)
from starloom.operators.history import close_validity_ranges, latest_per_key
from starloom.operators.rows import drop_null_keys, trim_columns
from starloom.sources.feeds import (
    BRONZE_COLUMNS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    Tables,
)

# The prefix and separator that the two ERP feeds add to CRM customer numbers.
DEMOGRAPHICS_ID_PREFIX = "NAS"
LOCATION_ID_SEPARATOR = "-"

CUSTOMER_NAME_COLUMNS = ("cst_firstname", "cst_lastname")

_REPAIRS = {"sls_sales": repair_amount, "sls_price": repair_price}


def cleanse(bronze: Tables, as_of: date) -> Tables:
    """Build the silver tables from the bronze tables, using `as_of` as the reference date."""
    transforms = {
        CUSTOMERS: silver_customers,
        PRODUCTS: silver_products,
        SALES: silver_sales,
        DEMOGRAPHICS: lambda raw: silver_demographics(raw, as_of),
        LOCATIONS: silver_locations,
        CATEGORIES: silver_categories,
    }
    return Tables(lambda feed: transforms[feed](bronze[feed]))


def silver_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate and cleanse customers, keeping the latest record for each ID."""
    return standardize_customers(latest_customer_records(raw))


def latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each non-null customer ID. A null create date ranks as the most recent."""
    return latest_per_key(
        drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date"
    )


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender. The customer number is left unchanged."""
    return trim_columns(customers, CUSTOMER_NAME_COLUMNS).withColumns(
        {
            "cst_marital_status": codes.decode_marital_status(
                F.col("cst_marital_status")
            ),
            "cst_gndr": codes.decode_gender_code(F.col("cst_gndr")),
        }
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Cleanse all product versions, replacing each source end date with one derived from the next version.

    History is tracked by the full raw key, so a product that moved to another category stays current in both.
    """
    return standardize_products(
        close_validity_ranges(raw, ["prd_key"], "prd_start_dt", "prd_end_dt")
    )


def standardize_products(products: DataFrame) -> DataFrame:
    """Split the composite key, default null costs to 0 and decode the product line."""
    category_id, product_number = split_composite_key(F.col("prd_key"))
    return products.select(
        "prd_id",
        category_id.alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        default_if_null(F.col("prd_cost"), 0).alias("prd_cost"),
        codes.decode_product_line(F.col("prd_line")).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )


def silver_sales(raw: DataFrame) -> DataFrame:
    """Parse the dates and repair the amount and price of every sales line.

    Both repairs read the raw values, so a line whose amount and price are both wrong can remain inconsistent.
    An invalid calendar date or a 32-bit overflow fails the query; `validate_sales` quarantines such lines instead.
    """
    measures = raw_measures()
    overflow_error = F.raise_error(
        F.format_string(
            "amount %s, quantity %s and price %s overflow 32 bits", *measures
        )
    )
    overflow_guard = F.when(overflows(*measures), overflow_error)
    return raw.withColumns(
        {name: int_to_date(F.col(name)) for name in SALES_DATES}
        | {
            name: overflow_guard.otherwise(repair(*measures).try_cast("int"))
            for name, repair in _REPAIRS.items()
        }
    )


class ValidatedSales(NamedTuple):
    """Cleansed valid sales lines, and the raw lines that would fail `silver_sales`, with a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_sales(raw: DataFrame) -> ValidatedSales:
    """Cleanse sales lines, quarantining invalid ones instead of failing the query."""
    measures = raw_measures()
    parsed_dates = F.struct(
        *[
            int_to_date(F.col(name), on_invalid="null").alias(name)
            for name in SALES_DATES
        ]
    )
    # The explode stops Spark from inlining the date parsing into the filters, which would parse each date twice and
    # make the generated method too large for the JVM to compile.
    parsed_df = raw.withColumn("days", F.explode(F.array(parsed_dates)))

    def is_invalid_date(name: str) -> Column:
        return F.isnull(f"days.{name}") & has_eight_characters(F.col(name))

    reason = (
        F.when(is_invalid_date("sls_order_dt"), "order_date")
        .when(is_invalid_date("sls_ship_dt"), "ship_date")
        .when(is_invalid_date("sls_due_dt"), "due_date")
        .when(overflows(*measures), "overflow")
    )
    accepted_df = parsed_df.filter(reason.isNull()).withColumns(
        {name: F.col(f"days.{name}") for name in SALES_DATES}
        | {name: repair(*measures).try_cast("int") for name, repair in _REPAIRS.items()}
    )
    rejected_df = parsed_df.filter(reason.isNotNull()).withColumn("reason", reason)
    return ValidatedSales(accepted_df.drop("days"), rejected_df.drop("days"))


def raw_measures() -> tuple[Column, Column, Column]:
    """Return the amount, quantity and price columns, in the order the repair functions expect."""
    return F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")


def silver_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Convert ERP IDs to CRM customer numbers, normalize genders and null out birth dates on or after `as_of`."""
    return raw.withColumns(
        {
            "cid": strip_prefix(F.col("cid"), DEMOGRAPHICS_ID_PREFIX),
            "bdate": null_future_dates(F.col("bdate"), as_of),
            "gen": codes.normalize_gender(F.col("gen")),
        }
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Convert ERP IDs to CRM customer numbers and normalize country names."""
    return raw.withColumns(
        {
            "cid": remove_separator(F.col("cid"), LOCATION_ID_SEPARATOR),
            "cntry": codes.normalize_country(F.col("cntry")),
        }
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """Return the ERP product categories, which need no cleansing."""
    return raw.select(*BRONZE_COLUMNS[CATEGORIES])
