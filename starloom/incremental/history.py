"""Historical and point-in-time queries that the gold layer's current-state tables cannot answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.history import latest_per_key
from starloom.operators.joins import as_of_join
from starloom.operators.rows import drop_null_keys
from starloom.plans.gold import PRODUCT_COLUMNS
from starloom.plans.silver import standardize_customers

_TRACKED_COLUMNS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)


def customer_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history with a validity range per version. Undated records are excluded.

    Records are first deduplicated to one per customer and day, which bounds the size of each window partition.
    """
    date_col = "cst_create_date"
    daily = standardize_customers(
        latest_per_key(
            drop_null_keys(raw, ["cst_id", date_col]), ["cst_id", date_col], date_col
        )
    )
    state = F.struct(*_TRACKED_COLUMNS)
    window = Window.partitionBy("cst_id").orderBy(date_col)
    changes = daily.withColumn("before", F.lag(state).over(window)).filter(
        ~state.eqNullSafe(F.col("before"))
    )
    return changes.select(
        "cst_id",
        F.row_number().over(window).alias("version_no"),
        *_TRACKED_COLUMNS,
        F.col(date_col).alias("valid_from"),
        F.date_sub(F.lead(date_col).over(window), 1).alias("valid_to"),
    )


def sales_at_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add cost and margin to each cleansed sales line from the silver product version valid on its order date.

    Silver validity ranges have no gaps, so this is the most recently started version that is valid for at least a day.
    Ties on product number and start date are broken by highest id, then highest cost.
    """
    start = F.col("prd_start_dt")
    end = F.col("prd_end_dt")
    versions = (
        products.filter(end.isNull() | (end >= start))
        .groupBy("prd_key", start)
        .agg(F.max(F.struct("prd_id", "prd_cost")).alias("winner"))
        .select("prd_key", start, "winner.*")
    )
    version_columns = ["prd_id", "prd_start_dt", "prd_cost"]
    joined = as_of_join(
        sales,
        versions,
        ("sls_prd_key", "sls_order_dt"),
        ("prd_key", "prd_start_dt"),
        version_columns,
    )
    margin = F.col("sls_sales") - F.col("sls_quantity").cast("bigint") * F.col(
        "prd_cost"
    )
    return joined.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
        *version_columns,
        margin.alias("margin"),
    )


def sales_at_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Join each cleansed sales line to the `customer_history` version valid on its order date.

    This attributes revenue to the customer's marital status at the time of sale. Lines that are undated or predate
    the customer's first dated record get null attributes.
    """
    version_columns = ["version_no", "cst_marital_status", "cst_gndr"]
    joined = as_of_join(
        sales,
        history,
        ("sls_cust_id", "sls_order_dt"),
        ("cst_id", "valid_from"),
        version_columns,
    )
    return joined.select(
        "sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales", *version_columns
    )


def product_dimension_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the product numbers added, removed, changed or only renumbered between two versions of the dimension."""
    sign, key = F.col("sign"), F.col("product_key")
    variants = (
        old.withColumn("sign", F.lit(-1))
        .unionByName(new.withColumn("sign", F.lit(1)))
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            (F.sum(sign) != 0).alias("differs"),
            F.min(F.when(sign < 0, key)).alias("old_key"),
            F.min(F.when(sign > 0, key)).alias("new_key"),
        )
    )
    old_key = F.min("old_key")
    new_key = F.min("new_key")
    change_type = (
        F.when(old_key.isNull(), "added")
        .when(new_key.isNull(), "removed")
        .when(F.bool_or("differs"), "changed")
        .when(old_key != new_key, "renumbered")
    )
    return (
        variants.groupBy("product_number")
        .agg(
            change_type.alias("change_type"),
            old_key.alias("old_key"),
            new_key.alias("new_key"),
        )
        .filter(F.isnotnull("change_type"))
    )
