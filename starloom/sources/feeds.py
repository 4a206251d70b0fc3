"""Names, file paths and schemas of the six source feeds, and access to their tables in any layer."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import SharedPath

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_prd_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"
DEMOGRAPHICS_DELTA = "erp_cust_delta"
LOCATION_DELTA = "erp_loc_delta"
CATEGORY_DELTA = "erp_px_cat_delta"
CSV_RECORDS = "csv_records"

# Table that holds the rows rejected by a permissive load.
QUARANTINE = "quarantine"

# Path of each feed, relative to the delivery directory.
FEED_FILES = {
    CUSTOMERS: "source_crm/cust_info.csv",
    PRODUCTS: "source_crm/prd_info.csv",
    SALES: "source_crm/sales_details.csv",
    DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    LOCATIONS: "source_erp/LOC_A101.csv",
    CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}
CRM_FEEDS = (CUSTOMERS, PRODUCTS, SALES)
ERP_FEEDS = (DEMOGRAPHICS, LOCATIONS, CATEGORIES)
FEEDS = CRM_FEEDS + ERP_FEEDS

# Table that holds each feed's incremental extract.
DELTAS = {
    CUSTOMERS: CUSTOMER_DELTA,
    PRODUCTS: PRODUCT_DELTA,
    SALES: SALES_DELTA,
    DEMOGRAPHICS: DEMOGRAPHICS_DELTA,
    LOCATIONS: LOCATION_DELTA,
    CATEGORIES: CATEGORY_DELTA,
}

Columns = dict[str, str]

# Column names and types of each feed, in file order. All columns are nullable and keys may be duplicated.
BRONZE_COLUMNS: dict[str, Columns] = {
    CUSTOMERS: {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    SALES: {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    DEMOGRAPHICS: {"cid": "string", "bdate": "date", "gen": "string"},
    LOCATIONS: {"cid": "string", "cntry": "string"},
    CATEGORIES: {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
}

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
REJECTED_SALES_COLUMNS = BRONZE_COLUMNS[SALES] | {"reason": "string"}

# Audit column that holds the load timestamp of every silver row.
LOAD_TIMESTAMP_COLUMN = "dwh_olusturma_tarihi"

_CLEANSED_COLUMNS = BRONZE_COLUMNS | {
    PRODUCTS: {"prd_id": "bigint", "cat_id": "string"} | BRONZE_COLUMNS[PRODUCTS],
    SALES: BRONZE_COLUMNS[SALES] | dict.fromkeys(SALES_DATES, "date"),
}
SILVER_COLUMNS = {
    feed: columns | {LOAD_TIMESTAMP_COLUMN: "timestamp_ntz"}
    for feed, columns in _CLEANSED_COLUMNS.items()
}

EXTRACT_COLUMNS: dict[str, Columns] = {
    **BRONZE_COLUMNS,
    **{delta: BRONZE_COLUMNS[feed] for feed, delta in DELTAS.items()},
    CSV_RECORDS: {
        "delivery_date": "date",
        "file_name": "string",
        "record_no": "bigint",
        "record_text": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


class Tables:
    """Lazy lookup of a layer's tables by name. Each DataFrame is built on first access and then reused."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._plan = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        return self._plan(name)


def read_extracts(spark: SparkSession, data_dir: str) -> Tables:
    """Read the raw Parquet extracts in `data_dir`, each a file or directory named `<table>.parquet`."""
    return Tables(
        lambda name: spark.read.schema(to_ddl(EXTRACT_COLUMNS[name])).parquet(
            f"{data_dir}/{name}.parquet"
        )
    )


def check_extract_columns(spark: SparkSession, data_dir: str) -> None:
    """Raise `ValueError` if a feed's column names, order or types differ from its declared schema."""
    for feed, expected in BRONZE_COLUMNS.items():
        actual = spark.read.parquet(f"{data_dir}/{feed}.parquet").dtypes
        if actual != list(expected.items()):
            raise ValueError(f"{feed} has the columns {dict(actual)}, not {expected}")


def stream_files(
    spark: SparkSession, path: str, like: str, batch_bytes: int = 2**36
) -> DataFrame:
    """Stream Parquet files using the schema of the extract `like`, reading about `batch_bytes` per micro-batch."""
    return (
        spark.readStream.schema(to_ddl(EXTRACT_COLUMNS[like]))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_extracts(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read extracts that share a schema as a single stream."""
    for name in names:
        # Spark does not fail on a glob with no matches, because it expects the files to arrive later.
        if not SharedPath(spark, f"{data_dir}/{name}.parquet").exists():
            raise FileNotFoundError(f"{data_dir} lacks {name}.parquet")
    return stream_files(
        spark, f"{data_dir}/{{{','.join(names)}}}.parquet", like=names[0]
    )
