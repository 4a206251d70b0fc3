"""Revenue reports: totals, trends and customer demographics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN
from starloom.functions.dates import age_on
from starloom.functions.measures import default_if_null, total
from starloom.operators.calendar import fill_calendar
from starloom.operators.skew import repartition_by_input_size
from starloom.plans.star import Star


def revenue_and_units(
    amount_col: str = "sales_amount", quantity_col: str = "quantity"
) -> list[Column]:
    """Return the revenue and units aggregate expressions shared by most reports."""
    return [total(amount_col).alias("revenue"), total(quantity_col).alias("units")]


def revenue_by_country_year(star: Star) -> DataFrame:
    """Aggregate lines, orders, revenue and units by customer country and order year, with share of annual revenue."""
    country_year_totals = (
        star.lines("country")
        .groupBy("country", F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_number").alias("order_count"),
            *revenue_and_units(),
        )
    )
    year_revenue = F.sum("revenue").over(Window.partitionBy("order_year"))
    return country_year_totals.withColumn(
        "year_share", F.try_divide("revenue", year_revenue)
    )


def business_totals(star: Star) -> DataFrame:
    """Return the overall business KPIs as a single row."""
    sales_totals = repartition_by_input_size(
        star.fact_sales, "order_number", "order_date"
    ).agg(
        F.count("*").alias("line_count"),
        *revenue_and_units(),
        F.avg("price").alias("mean_price"),
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("customer_key").alias("buyer_count"),
        F.count_distinct("product_key").alias("sold_product_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    *metric_cols, first_order_date, last_order_date = sales_totals.columns
    return sales_totals.select(
        *metric_cols,
        star.dim_customers.select(F.count("*")).scalar().alias("customer_count"),
        star.dim_products.select(F.count("*")).scalar().alias("product_count"),
        first_order_date,
        last_order_date,
    )


def monthly_sales_trend(star: Star) -> DataFrame:
    """Revenue of every month, empty ones included, with running totals, a three-month average and yearly growth."""
    monthly_revenue = (
        star.lines()
        .filter(F.isnotnull("order_date"))
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(total("sales_amount").alias("revenue"))
    )
    month_window = Window.orderBy("order_month")
    prior_year_revenue = F.lag("revenue", 12).over(month_window)
    return fill_calendar(monthly_revenue, "order_month", "month").withColumns(
        {
            "running_revenue": F.sum("revenue").over(month_window),
            "year_to_date": F.sum("revenue").over(
                month_window.partitionBy(F.year("order_month"))
            ),
            "moving_average": F.avg("revenue").over(month_window.rowsBetween(-2, 0)),
            "yearly_growth": F.try_divide(
                F.col("revenue") - prior_year_revenue, prior_year_revenue
            ),
        }
    )


def demographic_cube(star: Star) -> DataFrame:
    """Aggregate lines, buyers and revenue by every combination of gender, marital status and age band, with totals.

    Sales lines are pre-aggregated by customer and age band, so the cube expands customer rows rather than fact rows.
    """
    age = age_on(F.col("order_date"), F.col("birthdate"))
    age_band = (
        F.when(age < 30, "under 30")
        .when(age < 45, "30-44")
        .when(age < 60, "45-59")
        .when(age >= 60, "60+")
    )
    dimensions = {
        "gender": F.col("gender"),
        "marital_status": F.col("marital_status"),
        "age_band": age_band,
    }
    customer_totals = (
        star.lines("customer_id", "gender", "marital_status", "birthdate")
        .groupBy(
            "customer_id",
            *[
                default_if_null(expr, UNKNOWN).alias(name)
                for name, expr in dimensions.items()
            ],
        )
        .agg(F.count("*").alias("lines"), total("sales_amount").alias("amount"))
    )
    cube = customer_totals.cube(*dimensions).agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("customer_id").alias("buyer_count"),
        F.sum("amount").alias("revenue"),
    )
    return cube.fillna("all", list(dimensions))
