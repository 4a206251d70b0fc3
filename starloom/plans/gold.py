"""The gold layer: a customer dimension, a product dimension and a sales fact table, built from silver.

Key uniqueness is neither guaranteed by the sources nor enforced here. A duplicate lookup key causes join fan-out,
which duplicates the matching rows and their amounts; `starloom.quality.keys` reports where that happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import prefer_source
from starloom.operators.history import current_rows
from starloom.operators.joins import lookup_join, lookup_join_and_cluster
from starloom.operators.numbering import assign_surrogate_key
from starloom.operators.rows import select_rename
from starloom.operators.skew import HotKeys, find_hot_keys

# Maps each gold column's business name to its silver source column.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "cst_gndr",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
SALES_COLUMNS = {
    "order_number": "sls_ord_num",
    "order_date": "sls_order_dt",
    "ship_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
}
FACT_COLUMNS |= SALES_COLUMNS

# Sort order for assigning each dimension's surrogate keys. Only identical rows can tie.
CUSTOMER_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_ORDER = tuple(dict.fromkeys(["start_date", "product_number", *PRODUCT_COLUMNS]))

# Columns hashed to salt hot customer and product keys. Nearly every report reads these columns anyway.
_SALES_SALT_COLUMNS = ("sls_prd_key", "sls_cust_id", "sls_order_dt")


def join_demographics(
    customers: DataFrame, demographics: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the ERP birth date and gender, joining on customer number."""
    return lookup_join(
        customers, demographics, "cst_key", "cid", ["bdate", "gen"], hot=hot
    )


def join_location(
    customers: DataFrame, locations: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the ERP country, joining on customer number. It is null if no location matches, and n/a if blank."""
    return lookup_join(customers, locations, "cst_key", "cid", ["cntry"], hot=hot)


def join_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the ERP category, subcategory and maintenance flag, joining on category ID."""
    return lookup_join(
        products, categories, "cat_id", "id", ["cat", "subcat", "maintenance"]
    )


def lookup_product_key(
    sales: DataFrame,
    products: DataFrame,
    columns: Sequence[str] = ("product_key",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the product key, or other `columns`, to each sales line. Uses the current version regardless of order date."""
    return lookup_join(
        sales,
        products,
        "sls_prd_key",
        "product_number",
        columns,
        hot=hot,
        spread_by=_SALES_SALT_COLUMNS,
    )


def lookup_customer_key(
    sales: DataFrame,
    customers: DataFrame,
    columns: Sequence[str] = ("customer_key",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the customer key, or other `columns`, to each sales line."""
    return lookup_join(
        sales,
        customers,
        "sls_cust_id",
        "customer_id",
        columns,
        hot=hot,
        spread_by=_SALES_SALT_COLUMNS,
    )


def lookup_keys(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add both surrogate keys to each sales line. The two lookups share one hot key scan of the sales."""
    if hot is None:
        hot = find_hot_keys(sales, "sls_prd_key", "sls_cust_id")
    return lookup_customer_key(
        lookup_product_key(sales, products, hot=hot), customers, hot=hot
    )


def lookup_keys_and_cluster(
    sales: DataFrame, products: DataFrame, customers: DataFrame, by: str
) -> DataFrame:
    """Like `lookup_keys`, but reuse the customer join's shuffle to cluster on `by`. Requires unique customer IDs."""
    hot = find_hot_keys(sales, "sls_prd_key", "sls_cust_id")
    joined_df = lookup_product_key(sales, products, hot=hot)
    return lookup_join_and_cluster(
        joined_df,
        customers,
        "sls_cust_id",
        "customer_id",
        ["customer_key"],
        by=by,
        hot=hot,
        spread_by=_SALES_SALT_COLUMNS,
    )


def customer_attributes(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension without surrogate keys. The CRM gender takes precedence when known."""
    customer_hot = find_hot_keys(customers, "cst_key")["cst_key"]
    demographics_hot, location_hot = [
        find_hot_keys(erp_df, "cid")["cid"] for erp_df in (demographics, locations)
    ]
    joined_df = join_demographics(
        customers, demographics, {"cst_key": customer_hot, "cid": demographics_hot}
    )
    # Join fan-out makes a customer number that is hot in the demographics just as hot in the result.
    fanout_hot = {
        key: count for key, count in demographics_hot.items() if key not in location_hot
    }
    joined_df = join_location(
        joined_df,
        locations,
        {"cst_key": customer_hot | fanout_hot, "cid": location_hot},
    )
    gender = prefer_source(F.col("cst_gndr"), F.col("gen"))
    return select_rename(joined_df.withColumn("cst_gndr", gender), CUSTOMER_COLUMNS)


def product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension without surrogate keys: current versions joined to their categories."""
    return select_rename(
        join_category(current_rows(products, "prd_end_dt"), categories), PRODUCT_COLUMNS
    )


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension. Surrogate keys are row numbers, so they are valid only for this silver load."""
    return assign_surrogate_key(
        customer_attributes(customers, demographics, locations),
        CUSTOMER_ORDER,
        "customer_key",
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension. Surrogate keys are row numbers, so they are valid only for this silver load."""
    return assign_surrogate_key(
        product_attributes(products, categories), PRODUCT_ORDER, "product_key"
    )


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the sales fact table, replacing natural keys with surrogate keys. Unmatched lines get a null key."""
    return select_rename(lookup_keys(sales, products, customers, hot), FACT_COLUMNS)
