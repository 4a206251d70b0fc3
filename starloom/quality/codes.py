"""Audits of the coded columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import codes
from starloom.operators.rows import union_all
from starloom.plans.gold import join_demographics
from starloom.sources.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, Tables

_RULES = {
    CUSTOMERS: {
        "cst_marital_status": codes.decode_marital_status,
        "cst_gndr": codes.decode_gender_code,
    },
    PRODUCTS: {"prd_line": codes.decode_product_line},
    DEMOGRAPHICS: {"gen": codes.normalize_gender},
    LOCATIONS: {"cntry": codes.normalize_country},
}


def code_value_audit(bronze: Tables) -> DataFrame:
    """List each coded column's distinct raw values with their label and share of rows, to reveal unmapped codes."""
    unpivoted = [
        bronze[feed].unpivot([], list(rules), "column_name", "raw_value")
        for feed, rules in _RULES.items()
    ]
    value_counts = (
        union_all(unpivoted)
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    column_totals = value_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("table_rows")
    )
    labels = [
        F.when(F.col("column_name") == name, rule(F.col("raw_value")))
        for rules in _RULES.values()
        for name, rule in rules.items()
    ]
    return value_counts.join(F.broadcast(column_totals), "column_name").select(
        "column_name",
        "raw_value",
        F.coalesce(*labels).alias("label"),
        "row_count",
        F.try_divide("row_count", "table_rows").alias("row_share"),
    )


def gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count customers per pair of CRM and ERP gender, with the value that the dimension resolves each pair to."""
    crm = F.col("crm_gender")
    erp = F.col("erp_gender")
    pair_counts = (
        join_demographics(customers, demographics.dropDuplicates(["cid", "gen"]))
        .groupBy(
            F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender")
        )
        .agg(F.count("*").alias("customer_count"))
    )
    both_known = (crm != codes.UNKNOWN) & erp.isNotNull() & (erp != codes.UNKNOWN)
    return pair_counts.select(
        crm,
        erp,
        codes.prefer_source(crm, erp).alias("chosen_gender"),
        (both_known & (crm != erp)).alias("is_conflict"),
        "customer_count",
    )
