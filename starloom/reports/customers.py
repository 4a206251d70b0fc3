"""Customer reports: purchase summaries, RFM scores, cohort retention and active customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.calendar import daily_levels
from starloom.operators.numbering import rank_from_top
from starloom.operators.quantiles import quantile_scores
from starloom.operators.rows import drop_null_keys
from starloom.plans.star import Star
from starloom.reports.revenue import revenue_and_units
from starloom.scratch import pin


def customer_report(star: Star, today: date) -> DataFrame:
    """Return purchase metrics and revenue rank within country for every customer, including those with no orders."""
    customer_metrics = star.per_customer(
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("product_key").alias("product_count"),
        *revenue_and_units(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    metric_cols = ["order_count", "product_count", "revenue", "units"]
    customers = (
        customer_metrics.select(
            "customer_key",
            "customer_id",
            "country",
            *metric_cols,
            "first_order_date",
            "last_order_date",
        )
        .fillna(0, metric_cols)
        .withColumn("recency_days", F.datediff(F.lit(today), "last_order_date"))
        .withColumn("revenue_per_order", F.try_divide("revenue", "order_count"))
    )
    return rank_from_top(customers, ["country"], "revenue", "country_rank")


def compute_rfm_measures(sales: DataFrame, today: date) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value as of `today`, including buyers not in the CRM."""
    return (
        sales.filter(F.isnotnull("sls_cust_id") & (F.col("sls_order_dt") <= today))
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.datediff(F.lit(today), F.max("sls_order_dt")).alias("recency_days"),
            F.count_distinct("sls_ord_num").alias("order_count"),
            total("sls_sales").alias("revenue"),
        )
    )


def rfm_scores(sales: DataFrame, today: date) -> DataFrame:
    """Score each buyer's RFM measures by quintile, from 1 (worst) to 5 (best)."""
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("revenue"),
    }
    return quantile_scores(
        pin(compute_rfm_measures(sales, today), "buyers"), score_inputs, levels=5
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    active_months = (
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
        .groupBy("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month"))
        .agg(total("sls_sales").alias("amount"))
    )
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("amount").alias("revenue"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def rolling_active_customers(
    sales: DataFrame, window_days: tuple[int, ...] = (1, 30, 365)
) -> DataFrame:
    """Return daily counts of new buyers and exact counts of distinct buyers in each trailing window.

    Each order date starts an active interval that ends when the window elapses or the customer orders again. A
    customer's intervals never overlap, so summing them counts each customer once without a distinct count.
    """
    order_date = F.col("sls_order_dt")
    weight = F.lit(1)
    window = Window.partitionBy("sls_cust_id").orderBy(order_date)
    order_days = (
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
        .select("sls_cust_id", order_date)
        .distinct()
        .withColumns(
            {
                "next_day": F.lead(order_date).over(window),
                "is_first": F.lag(order_date).over(window).isNull(),
            }
        )
    )
    active_intervals = {
        f"active_{days}d": (
            order_date,
            F.least(F.date_add(order_date, days), "next_day"),
            weight,
        )
        for days in window_days
    }
    return daily_levels(
        order_days,
        order_date,
        new_customers=(
            F.when(F.col("is_first"), order_date),
            F.date_add(order_date, 1),
            weight,
        ),
        **active_intervals,
    )
