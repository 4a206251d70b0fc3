"""Product sales and profitability reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.numbering import running_totals
from starloom.operators.rows import drop_null_keys
from starloom.operators.skew import repartition_by_input_size
from starloom.plans.star import Star
from starloom.reports.revenue import revenue_and_units
from starloom.scratch import pin

# Cumulative revenue percentage cutoffs for classes A and B.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def category_rollup(star: Star) -> DataFrame:
    """Roll up sales by product, subcategory, category and grand total, with each row's share of parent revenue."""
    hierarchy = ["category", "subcategory", "product_number"]
    rollup = (
        repartition_by_input_size(star.lines(*hierarchy), "order_number", "order_date")
        .rollup(*hierarchy)
        .agg(
            (len(hierarchy) - F.bit_count(F.grouping_id())).alias("depth"),
            *revenue_and_units(),
            F.count_distinct("order_number").alias("order_count"),
        )
    )
    rollup = pin(rollup, "category-rollup")

    # Find the parent with a join rather than a window to avoid skew: one subcategory may hold most of the products.
    depth = F.col("depth")
    parents = rollup.filter(depth < len(hierarchy)).select(
        F.struct(depth + 1, "category", "subcategory").alias("path"),
        F.col("revenue").alias("parent_revenue"),
    )
    parent_path = F.struct(
        depth,
        F.when(depth > 1, F.col("category")),
        F.when(depth > 2, F.col("subcategory")),
    )
    return rollup.join(parents, parent_path == F.col("path"), "left").select(
        depth,
        *hierarchy,
        "revenue",
        "units",
        "order_count",
        F.try_divide("revenue", "parent_revenue").alias("parent_share"),
    )


def product_report(star: Star) -> DataFrame:
    """Summarize orders, buyers, revenue and realized price for every current product, including unsold ones."""
    product_metrics = star.per_product(
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("customer_key").alias("buyer_count"),
        F.count_distinct(F.trunc("order_date", "month")).alias("selling_months"),
        *revenue_and_units(),
        F.max("order_date").alias("last_order_date"),
    )
    metric_cols = ["order_count", "buyer_count", "selling_months", "revenue", "units"]
    return (
        product_metrics.select(
            "product_key", "product_number", "category", *metric_cols, "last_order_date"
        )
        .fillna(0, metric_cols)
        .withColumn("revenue_per_unit", F.try_divide("revenue", "units"))
    )


def product_yearly_change(star: Star) -> DataFrame:
    """Compare each product's yearly revenue with the previous year and with its own mean."""
    yearly_revenue = (
        drop_null_keys(
            star.lines("product_key", "product_number"), ["product_key", "order_date"]
        )
        .groupBy(
            "product_key", F.year("order_date").alias("order_year"), "product_number"
        )
        .agg(total("sales_amount").alias("revenue"))
    )
    revenue = F.col("revenue")
    product_window = Window.partitionBy("product_key")
    previous_revenue = F.max(revenue).over(
        product_window.orderBy("order_year").rangeBetween(-1, -1)
    )
    year_count = F.count("*").over(product_window)
    total_revenue = F.sum(revenue).over(product_window)
    scaled_deviation = revenue * year_count - total_revenue
    return yearly_revenue.withColumns(
        {
            "previous_revenue": previous_revenue,
            "revenue_change": revenue - previous_revenue,
            "mean_revenue": total_revenue / year_count,
            "versus_mean": F.when(scaled_deviation > 0, "above")
            .when(scaled_deviation < 0, "below")
            .otherwise("equal"),
        }
    )


def top_products_per_country(star: Star, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per customer country and category. Each task shuffles only its local top N."""
    product_revenue = (
        drop_null_keys(
            star.lines("country", "category", "product_number"), ["product_number"]
        )
        .groupBy("country", "category", "product_number")
        .agg(total("sales_amount").alias("revenue"))
    )
    rank_window = Window.partitionBy("country", "category").orderBy(
        F.desc("revenue"), "product_number"
    )
    return (
        product_revenue.withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select("country", "category", "sales_rank", "product_number", "revenue")
    )


def product_abc_classes(star: Star) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    revenue = F.col("revenue")
    product_revenue = (
        drop_null_keys(star.lines("product_key", "product_number"), ["product_key"])
        .groupBy("product_key", "product_number")
        .agg(F.sum("sales_amount").alias("revenue"))
        .filter(revenue > 0)
    )
    ranked = running_totals(
        product_revenue,
        [],
        [revenue.desc(), "product_key"],
        {"sales_rank": F.lit(1), "reached": revenue},
    )
    ranked = ranked.withColumn("overall", ranked.select(F.sum(revenue)).scalar())

    # Decimals keep the comparison exact where a total times 100 would overflow a 64-bit integer.
    scaled_preceding = (F.col("reached") - revenue).cast("decimal(20)") * 100
    grand_total = F.col("overall").cast("decimal(20)")
    abc_class = F.when(scaled_preceding < grand_total * CLASS_A_PERCENT, "A").when(
        scaled_preceding < grand_total * CLASS_B_PERCENT, "B"
    )
    return ranked.select(
        *product_revenue.columns,
        "sales_rank",
        F.try_divide("reached", "overall").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def margin_by_product_line(star: Star) -> DataFrame:
    """Compute gross margin at current cost per product line, maintenance flag and quarter."""
    lines = star.lines("product_number", "product_line", "maintenance", "cost")
    revenue = F.sum("sales_amount")
    goods_cost = F.sum(F.col("quantity").cast("bigint") * F.col("cost"))
    return (
        drop_null_keys(lines, ["product_number", "sales_amount", "quantity"])
        .groupBy(
            "product_line",
            "maintenance",
            F.trunc("order_date", "quarter").alias("order_quarter"),
        )
        .agg(
            revenue.alias("revenue"),
            goods_cost.alias("goods_cost"),
            (revenue - goods_cost).alias("margin"),
            F.try_divide(revenue - goods_cost, revenue).alias("margin_rate"),
            F.count_if(F.col("cost") <= 0).alias("uncosted_lines"),
        )
    )


def price_volume_split(star: Star) -> DataFrame:
    """Decompose each category's year-over-year change in quarterly revenue into price, volume and assortment effects.

    A product is comparable if it has positive revenue and units in both quarters. For those, current units at
    prior-year prices separate `price_index` from `volume_index`. The other products' revenue change is `range_effect`.
    """
    lines = star.lines("product_key", "category")
    lines = drop_null_keys(
        lines, ["product_key", "order_date", "sales_amount", "quantity"]
    )
    quarterly_sales = lines.groupBy(
        "category", "product_key", F.trunc("order_date", "quarter").alias("quarter")
    ).agg(
        F.struct(
            F.sum("sales_amount").alias("revenue"), F.sum("quantity").alias("units")
        ).alias("sold")
    )
    # Emit each quarter twice: as the current period, and as the baseline for the same quarter a year later.
    stack_expr = "stack(2, quarter, sold, NULL, add_months(quarter, 12), NULL, sold) AS (order_quarter, now, before)"
    paired = quarterly_sales.selectExpr("category", "product_key", stack_expr).groupBy(
        "category", "product_key", "order_quarter"
    )
    paired = paired.agg(F.max("now").alias("now"), F.max("before").alias("before"))

    current, prior = F.col("now"), F.col("before")
    is_comparable = (
        (current["revenue"] > 0)
        & (current["units"] > 0)
        & (prior["revenue"] > 0)
        & (prior["units"] > 0)
    )
    revenue_at_prior_prices = F.sum(
        F.when(is_comparable, current["units"] * (prior["revenue"] / prior["units"]))
    )
    revenue_change = F.zeroifnull(current["revenue"]) - F.zeroifnull(prior["revenue"])
    decomposition = paired.groupBy("category", "order_quarter").agg(
        F.sum(current["revenue"]).alias("revenue"),
        F.sum(prior["revenue"]).alias("previous_revenue"),
        F.count_if(is_comparable).alias("comparable_products"),
        (
            F.sum(F.when(is_comparable, current["revenue"])) / revenue_at_prior_prices
        ).alias("price_index"),
        (
            revenue_at_prior_prices / F.sum(F.when(is_comparable, prior["revenue"]))
        ).alias("volume_index"),
        F.sum(F.when(is_comparable, 0).otherwise(revenue_change)).alias("range_effect"),
    )
    return drop_null_keys(decomposition, ["revenue", "previous_revenue"])
