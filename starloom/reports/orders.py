"""Order and shipping performance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.calendar import daily_levels
from starloom.operators.numbering import running_totals
from starloom.operators.rows import drop_null_keys
from starloom.plans.star import Star
from starloom.reports.revenue import revenue_and_units


def order_summary(sales: DataFrame) -> DataFrame:
    """Aggregate to one row per order. The completion date is the latest ship date, or null if any line lacks one."""
    all_shipped = F.count("sls_ship_dt") == F.count("*")
    return (
        drop_null_keys(sales, ["sls_ord_num"])
        .groupBy(F.col("sls_ord_num").alias("order_number"))
        .agg(
            F.min("sls_cust_id").alias("customer_id"),
            F.min("sls_order_dt").alias("order_date"),
            F.count("*").alias("line_count"),
            F.count_distinct("sls_cust_id").alias("customer_count"),
            F.count_distinct("sls_prd_key").alias("product_count"),
            *revenue_and_units("sls_sales", "sls_quantity"),
            F.when(all_shipped, F.max("sls_ship_dt")).alias("completed_date"),
        )
    )


def customer_order_sequence(sales: DataFrame) -> DataFrame:
    """Number each customer's dated orders chronologically, with days since the previous order and running revenue."""
    orders = order_summary(sales).select(
        "order_number", "customer_id", "order_date", "revenue"
    )
    sequenced_orders = running_totals(
        drop_null_keys(orders, ["customer_id", "order_date"]),
        ["customer_id"],
        ["order_date", "order_number"],
        totals={"sequence_no": F.lit(1), "running_revenue": F.col("revenue")},
        previous={"previous_date": "order_date"},
    )
    gap_days = F.datediff("order_date", "previous_date").alias("gap_days")
    return sequenced_orders.select(
        *orders.columns, "sequence_no", gap_days, "running_revenue"
    )


def shipping_performance(star: Star) -> DataFrame:
    """Summarize days to ship and late lines per customer country and order month.

    The percentiles are exact. They come from a histogram of days to ship, so group size is bounded by the day range.
    """
    group_cols = ["country", "order_month"]
    histogram = (
        star.lines("country")
        .filter((F.col("ship_date") >= F.col("order_date")) & F.isnotnull("due_date"))
        .withColumns(
            {
                "order_month": F.trunc("order_date", "month"),
                "days": F.datediff("ship_date", "order_date"),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("ship_date") > F.col("due_date")).alias("late"),
        )
    )
    line_count = F.sum("lines")
    late_count = F.sum("late")
    window = Window.partitionBy(*group_cols)
    histogram = histogram.withColumns(
        {
            "reached": line_count.over(window.orderBy("days")),
            "size": line_count.over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("size") * percent, F.col("days"))
        )

    return histogram.groupBy(*group_cols).agg(
        line_count.alias("line_count"),
        late_count.alias("late_count"),
        (late_count / line_count).alias("late_rate"),
        (F.sum(F.col("days") * F.col("lines")) / line_count).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
    )


def daily_backlog(sales: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog: ordered but unshipped lines, their amount, and the number overdue."""
    order_date = F.col("sls_order_dt")
    ship_date = F.col("sls_ship_dt")
    line_count = F.col("lines")
    totals_by_dates = (
        drop_null_keys(sales, ["sls_order_dt"])
        .groupBy(order_date, ship_date, "sls_due_dt")
        .agg(F.count("*").alias("lines"), total("sls_sales").alias("amount"))
    )
    overdue_from = F.when(
        F.isnotnull("sls_due_dt"), F.greatest(order_date, F.date_add("sls_due_dt", 1))
    )
    return daily_levels(
        totals_by_dates,
        order_date,
        open_lines=(order_date, ship_date, line_count),
        open_amount=(order_date, ship_date, F.col("amount")),
        overdue_lines=(overdue_from, ship_date, line_count),
    )
