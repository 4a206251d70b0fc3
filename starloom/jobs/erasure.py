"""Enforce data retention: delete inactive customers from every layer and keep their sales with a null customer ID."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.filesystem import SharedPath
from starloom.functions.dates import int_to_date
from starloom.functions.keys import remove_separator, strip_prefix
from starloom.jobs.export import export_star
from starloom.jobs.loads import LoadOptions, load_silver
from starloom.jobs.warehouse import Warehouse
from starloom.operators.joins import lookup_join
from starloom.operators.rows import drop_null_keys
from starloom.plans.silver import DEMOGRAPHICS_ID_PREFIX, LOCATION_ID_SEPARATOR
from starloom.scratch import pin, temporary_pins
from starloom.sources.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES, Tables


def erase_inactive(
    warehouse: Warehouse,
    cutoff: date,
    loaded_at: datetime,
    options: LoadOptions = LoadOptions(),
) -> list[str]:
    """Erase the customers who were last active before `cutoff` from bronze, then from silver, gold and the export.

    Each layer is updated atomically, and an interrupted erasure is completed by rerunning it. Old versions written by
    this process are deleted. Paths to those of other processes are returned and must be deleted to finish the erasure.

    Raises `ValueError` if the warehouse has merged or streamed tables, because bronze doesn't reflect their activity.
    """
    if (
        warehouse.incremental.current().tables
        or SharedPath(warehouse.spark, f"{warehouse.root}/streams").names()
    ):
        raise ValueError(
            "Merged or streamed tables hold activity that bronze lacks, so no one was erased"
        )
    with temporary_pins(warehouse.spark):
        bronze = warehouse.bronze.tables()
        expired_ids_df = pin(
            expired_ids(bronze[CUSTOMERS], bronze[SALES], cutoff), "expired-ids"
        )
        if not expired_ids_df.isEmpty():
            expired_numbers_df = pin(
                expired_numbers(bronze[CUSTOMERS], expired_ids_df), "expired-numbers"
            )
            warehouse.bronze.full_refresh(
                _filter_retained(bronze, expired_ids_df, expired_numbers_df)
            )
    if warehouse.bronze.snapshot().version not in (
        0,
        warehouse.silver.snapshot().notes.get("bronze_version"),
    ):
        load_silver(warehouse, loaded_at, options)
    if warehouse.export.current().tables:
        export_star(warehouse.silver.tables(), warehouse.export)
    stores = (warehouse.bronze.store, warehouse.silver.store, warehouse.export)
    return [
        path for store in stores for path in store.discard_superseded(keep_versions=1)
    ]


def expired_ids(
    customers_df: DataFrame, raw_sales_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return each `cst_id` whose latest record and latest order both precede `cutoff`. Undated IDs never expire."""
    record_dates_df = customers_df.select(
        "cst_id", F.col("cst_create_date").alias("day"), F.lit(True).alias("has_record")
    )
    order_dates_df = raw_sales_df.select(
        "sls_cust_id",
        int_to_date(F.col("sls_order_dt"), on_invalid="null"),
        F.lit(False),
    )
    is_expired = F.bool_or("has_record") & (F.max("day") < cutoff)
    flagged_df = (
        drop_null_keys(record_dates_df.union(order_dates_df), ["cst_id"])
        .groupBy("cst_id")
        .agg(is_expired.alias("expired"))
    )
    return flagged_df.filter("expired").select("cst_id")


def expired_numbers(customers_df: DataFrame, expired_ids_df: DataFrame) -> DataFrame:
    """Return each `cst_key` that is associated only with IDs in `expired_ids_df`."""
    id_key_pairs_df = (
        drop_null_keys(customers_df, ["cst_id", "cst_key"])
        .select("cst_id", "cst_key")
        .distinct()
    )
    flagged_df = (
        _flag_expired(id_key_pairs_df, F.col("cst_id"), expired_ids_df)
        .groupBy("cst_key")
        .agg(F.bool_and("_expired").alias("expired"))
    )
    return flagged_df.filter("expired").select("cst_key")


def _filter_retained(
    bronze: Tables, expired_ids_df: DataFrame, expired_numbers_df: DataFrame
) -> dict[str, DataFrame]:
    def drop_expired(df: DataFrame, key: Column, expired_df: DataFrame) -> DataFrame:
        return (
            _flag_expired(df, key, expired_df).filter("NOT _expired").drop("_expired")
        )

    customer_id = F.col("sls_cust_id")
    erp_id = F.col("cid")
    number_without_id = F.when(F.isnull("cst_id"), F.col("cst_key"))
    return {
        CUSTOMERS: drop_expired(
            drop_expired(bronze[CUSTOMERS], F.col("cst_id"), expired_ids_df),
            number_without_id,
            expired_numbers_df,
        ),
        DEMOGRAPHICS: drop_expired(
            bronze[DEMOGRAPHICS],
            strip_prefix(erp_id, DEMOGRAPHICS_ID_PREFIX),
            expired_numbers_df,
        ),
        LOCATIONS: drop_expired(
            bronze[LOCATIONS],
            remove_separator(erp_id, LOCATION_ID_SEPARATOR),
            expired_numbers_df,
        ),
        SALES: _flag_expired(bronze[SALES], customer_id, expired_ids_df).withColumn(
            "sls_cust_id", F.when(~F.col("_expired"), customer_id)
        ),
    }


def _flag_expired(df: DataFrame, key: Column, expired_df: DataFrame) -> DataFrame:
    """Add an `_expired` flag indicating whether `key` appears in the single-column `expired_df`."""
    lookup_df = expired_df.toDF("_subject").withColumn("_expired", F.lit(True))
    flagged_df = lookup_join(
        df.withColumn("_subject", key), lookup_df, "_subject", "_subject", ["_expired"]
    )
    return flagged_df.drop("_subject").fillna(False, ["_expired"])
