"""Report entry points that run against a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import TODAY
from starloom.plans.extracts import build_silver_sales, build_star_schema
from starloom.reports import baskets, customers, orders, products, revenue, sketches
from starloom.sources.feeds import SALES, read_extracts
from starloom.sources.snapshots import create_scratch_tables


def revenue_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and orders by customer country and order year."""
    return revenue.revenue_by_country_year(build_star_schema(spark, data_dir))


def business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall business KPIs."""
    return revenue.business_totals(build_star_schema(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with running totals, moving average and yearly growth."""
    return revenue.monthly_sales_trend(build_star_schema(spark, data_dir))


def demographic_cube(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate revenue and buyers by every combination of gender, marital status and age band."""
    return revenue.demographic_cube(build_star_schema(spark, data_dir, today))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category, subcategory and product."""
    return products.category_rollup(build_star_schema(spark, data_dir))


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, buyers and realized price for each current product."""
    return products.product_report(build_star_schema(spark, data_dir))


def product_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly revenue with its previous year and its average."""
    return products.product_yearly_change(build_star_schema(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and category."""
    return products.top_products_per_country(build_star_schema(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return products.product_abc_classes(build_star_schema(spark, data_dir))


def margin_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross margin by product line, maintenance flag and quarter."""
    return products.margin_by_product_line(build_star_schema(spark, data_dir))


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year growth per category and quarter into price, volume and assortment effects."""
    return products.price_volume_split(build_star_schema(spark, data_dir))


def customer_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each customer's purchase metrics and rank within their country."""
    return customers.customer_report(build_star_schema(spark, data_dir, today), today)


def rfm_scores(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.rfm_scores(build_silver_sales(spark, data_dir), today)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each monthly cohort of first-time buyers."""
    return customers.cohort_retention(build_silver_sales(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new buyers, and active buyers over rolling 1-, 30- and 365-day windows."""
    return customers.rolling_active_customers(build_silver_sales(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's value, size and completion date."""
    return orders.order_summary(build_silver_sales(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each customer's orders by date, with time between orders and cumulative spend."""
    return orders.customer_order_sequence(build_silver_sales(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days to ship and late shipments by country and month."""
    return orders.shipping_performance(build_star_schema(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue order lines at the end of each day."""
    return orders.daily_backlog(build_silver_sales(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together."""
    return baskets.products_bought_together(read_extracts(spark, data_dir)[SALES])


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of subcategories bought in the same order."""
    current_products = build_star_schema(spark, data_dir).product_attributes()
    return baskets.frequent_subcategory_sets(
        read_extracts(spark, data_dir)[SALES], current_products
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly buyer sketches per category, then use them to estimate monthly, yearly and all-time buyers."""
    store = create_scratch_tables(spark)
    store.replace(
        {
            "buyer_sketches": sketches.monthly_buyer_sketches(
                build_star_schema(spark, data_dir)
            )
        }
    )
    return sketches.estimate_buyers(store.read("buyer_sketches"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value per year."""
    return sketches.order_value_quantiles(build_silver_sales(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers and products: all keys in at least 0.5% of sales lines, and none below 0.4%."""
    return sketches.find_heavy_hitters(
        read_extracts(spark, data_dir)[SALES], ["sls_cust_id", "sls_prd_key"]
    )
