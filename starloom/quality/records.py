"""Audits of how successive customer records and product versions are resolved."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.history import drop_one_per_key
from starloom.operators.joins import lookup_join
from starloom.plans.silver import latest_customer_records


def dropped_customer_records(raw: DataFrame) -> DataFrame:
    """Return every raw customer record that the silver load drops, with the reason."""
    latest_records = latest_customer_records(raw).select(
        "cst_id", F.struct(*raw.columns).alias("kept")
    )
    joined = lookup_join(raw, latest_records, "cst_id", "cst_id", ["kept"])
    retained_date = F.col("kept.cst_create_date")
    reason = (
        F.when(F.isnull("cst_id"), "no_id")
        .when(F.struct(*raw.columns) == F.col("kept"), "repeat")
        .when(retained_date.eqNullSafe(F.col("cst_create_date")), "tie")
        .when(retained_date.isNull(), "beaten_by_undated")
        .otherwise("older")
    )
    labelled = joined.select(*raw.columns, reason.alias("reason"))
    # The retained record matches itself, so exclude one exact match per customer.
    is_exact_match = F.col("reason") == "repeat"
    return labelled.filter(~is_exact_match).unionByName(
        drop_one_per_key(labelled.filter(is_exact_match), ["cst_id"])
    )


def product_history_audit(products: DataFrame, today: date) -> DataFrame:
    """Return products with multiple current versions, a null or future start date, or an inverted date range."""
    start = F.col("prd_start_dt")
    end = F.col("prd_end_dt")
    version_stats = products.groupBy(F.col("prd_key").alias("product_number")).agg(
        F.count("*").alias("version_count"),
        F.count_if(end.isNull()).alias("open_count"),
        F.count_if(start.isNull()).alias("undated_count"),
        F.count_if(end < start).alias("inverted_count"),
        F.count_if(start > today).alias("future_count"),
        F.count_distinct("cat_id").alias("category_count"),
    )
    has_date_anomaly = F.greatest("undated_count", "inverted_count", "future_count") > 0
    return version_stats.filter((F.col("open_count") > 1) | has_date_anomaly)
