"""Audits of the sales lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import has_eight_characters, int_to_date
from starloom.functions.measures import (
    expected_line_amount,
    repair_amount,
    repair_price,
    total,
)
from starloom.operators.joins import lookup_join
from starloom.operators.quantiles import lower_median
from starloom.operators.rows import union_all
from starloom.plans.silver import raw_measures
from starloom.plans.star import Star
from starloom.scratch import pin
from starloom.sources.feeds import SALES_DATES


def sales_repair_audit(raw: DataFrame) -> DataFrame:
    """Report line counts, amounts before and after repair, and remaining inconsistencies by amount and price state."""
    amount, quantity, price = measures = raw_measures()
    repaired_amount = repair_amount(*measures)
    repaired_price = repair_price(*measures)
    amount_state = (
        _classify_sign(amount)
        .when(amount != expected_line_amount(quantity, price), "mismatch")
        .otherwise("ok")
    )
    price_state = _classify_sign(price).otherwise("ok")
    is_inconsistent = F.coalesce(
        repaired_amount != quantity * repaired_price, F.lit(True)
    )
    return raw.groupBy(
        amount_state.alias("amount_state"), price_state.alias("price_state")
    ).agg(
        F.count("*").alias("line_count"),
        total(amount).alias("raw_amount"),
        total(repaired_amount).alias("repaired_amount"),
        F.count_if(is_inconsistent).alias("inconsistent_count"),
    )


def sales_date_audit(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the dates that are missing, malformed, invalid or before the order date, per raw extract and column.

    Lines are pre-aggregated by combination of dates, so each combination is parsed once.
    """
    lines = union_all(
        [
            raw.select(F.lit(name).alias("table_name"), *SALES_DATES)
            for name, raw in extracts.items()
        ]
    )
    dates = (
        lines.groupBy("table_name", *SALES_DATES)
        .agg(F.count("*").alias("lines"))
        .withColumn("ordered", int_to_date(F.col("sls_order_dt"), "null"))
        .unpivot(
            ["table_name", "lines", "ordered"],
            list(SALES_DATES),
            "column_name",
            "number",
        )
    )
    raw_date = F.col("number")
    parsed_date = int_to_date(raw_date, "null")
    state = (
        F.when(raw_date.isNull(), "missing")
        .when(raw_date == 0, "zero")
        .when(~has_eight_characters(raw_date), "wrong_length")
        .when(parsed_date.isNull(), "impossible")
        .when(parsed_date < F.col("ordered"), "before_order")
        .otherwise("ok")
    )
    return dates.groupBy("table_name", "column_name", state.alias("date_state")).agg(
        F.sum("lines").alias("line_count"),
        F.min(raw_date).alias("min_value"),
        F.max(raw_date).alias("max_value"),
    )


def repeated_sales_lines(raw: DataFrame) -> DataFrame:
    """Return the sales lines that have exact duplicates, with the excess amount that the duplicates add."""
    copies = F.col("copies")
    duplicates = (
        raw.groupBy(*raw.columns).agg(F.count("*").alias("copies")).filter(copies > 1)
    )
    return duplicates.withColumn("excess_amount", F.col("sls_sales") * (copies - 1))


def price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Return the cleansed lines priced more than `factor` times above or below their product's median price."""
    priced_lines = sales.filter(F.isnotnull("sls_prd_key") & (F.col("sls_price") > 0))
    medians = pin(
        lower_median(priced_lines, "sls_prd_key", "sls_price", "median_price"),
        "medians",
    )
    price = F.col("sls_price").cast("bigint")
    median = F.col("median_price").cast("bigint")
    return (
        lookup_join(
            priced_lines, medians, "sls_prd_key", "sls_prd_key", ["median_price"]
        )
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "sls_ord_num",
            "sls_prd_key",
            "sls_cust_id",
            "sls_order_dt",
            "sls_price",
            "median_price",
        )
    )


def layer_reconciliation(raw: DataFrame, sales: DataFrame, star: Star) -> DataFrame:
    """Reconcile sales amounts by order month across bronze, silver and gold, showing the effect of repairs and joins.

    Each layer is totalled independently, so the result also exposes layers that come from different loads, and lines
    that a permissive load has quarantined.
    """
    bronze = raw.select(
        int_to_date(F.col("sls_order_dt"), on_invalid="null").alias("order_date"),
        F.lit(1).alias("source_rows"),
        F.col("sls_sales").alias("bronze_amount"),
    )
    silver = sales.select(
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("silver_amount"),
    )
    is_unmatched = F.isnull("product_number") | F.isnull("customer_id")
    gold = star.lines("product_number", "customer_id").select(
        "order_date",
        F.lit(1).alias("gold_rows"),
        F.col("sales_amount").alias("gold_amount"),
        F.when(is_unmatched, F.col("sales_amount")).alias("unmatched_amount"),
    )
    layers = union_all([bronze, silver, gold], fill_missing=True)
    metric_cols = [
        "source_rows",
        "gold_rows",
        "bronze_amount",
        "silver_amount",
        "gold_amount",
    ]
    monthly_totals = layers.groupBy(
        F.trunc("order_date", "month").alias("order_month")
    ).agg(*[total(name).alias(name) for name in [*metric_cols, "unmatched_amount"]])
    return monthly_totals.select(
        "order_month",
        *metric_cols,
        (F.col("silver_amount") - F.col("bronze_amount")).alias("repair_effect"),
        (F.col("gold_amount") - F.col("silver_amount")).alias("join_effect"),
        "unmatched_amount",
    )


def _classify_sign(value: Column) -> Column:
    return (
        F.when(value.isNull(), "missing")
        .when(value == 0, "zero")
        .when(value < 0, "negative")
    )
