"""Registries of the reports, streams and queries available from the CLI."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.identity import duplicates
from starloom.identity.linkage import Linkage
from starloom.incremental import history
from starloom.incremental.products import ProductHistory
from starloom.jobs.records import count_records
from starloom.models import (
    anomalies,
    categories,
    forecast,
    propensity,
    recommendations,
    segments,
)
from starloom.operators.profiling import profile_columns
from starloom.plans.silver import validate_sales
from starloom.plans.star import Star
from starloom.quality import codes, keys, records, sales
from starloom.reports import baskets, customers, orders, products, revenue, sketches
from starloom.sources.feeds import (
    CSV_RECORDS,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Tables,
)
from starloom.sources.snapshots import TableSet
from starloom.streaming import loads

_PACKAGES = (
    "jobs",
    "plans",
    "quality",
    "identity",
    "incremental",
    "reports",
    "streaming",
    "models",
)


@dataclass(frozen=True)
class Inputs:
    """Inputs available to a job running on a stored warehouse. Tables are read lazily."""

    bronze: Tables
    silver: Tables
    star: Star
    today: date

    @property
    def sales(self) -> DataFrame:
        return self.silver[SALES]

    def linkage(self) -> Linkage:
        return Linkage(
            self.bronze[CUSTOMERS], self.silver[DEMOGRAPHICS], self.silver[LOCATIONS]
        )


REPORTS: dict[str, Callable[[Inputs], DataFrame]] = {
    # Revenue and products
    "revenue_by_country_year": lambda ctx: revenue.revenue_by_country_year(ctx.star),
    "business_totals": lambda ctx: revenue.business_totals(ctx.star),
    "monthly_sales_trend": lambda ctx: revenue.monthly_sales_trend(ctx.star),
    "demographic_cube": lambda ctx: revenue.demographic_cube(ctx.star),
    "category_rollup": lambda ctx: products.category_rollup(ctx.star),
    "product_report": lambda ctx: products.product_report(ctx.star),
    "product_yearly_change": lambda ctx: products.product_yearly_change(ctx.star),
    "top_products_per_country": lambda ctx: products.top_products_per_country(ctx.star),
    "product_abc_classes": lambda ctx: products.product_abc_classes(ctx.star),
    "margin_by_product_line": lambda ctx: products.margin_by_product_line(ctx.star),
    "price_volume_split": lambda ctx: products.price_volume_split(ctx.star),
    "sales_at_product_version": lambda ctx: history.sales_at_product_version(
        ctx.sales, ctx.silver[PRODUCTS]
    ),
    # Customers and orders
    "customer_report": lambda ctx: customers.customer_report(ctx.star, ctx.today),
    "customer_history": lambda ctx: history.customer_history(ctx.bronze[CUSTOMERS]),
    "sales_at_customer_version": lambda ctx: history.sales_at_customer_version(
        ctx.sales, history.customer_history(ctx.bronze[CUSTOMERS])
    ),
    "rfm_scores": lambda ctx: customers.rfm_scores(ctx.sales, ctx.today),
    "cohort_retention": lambda ctx: customers.cohort_retention(ctx.sales),
    "rolling_active_customers": lambda ctx: customers.rolling_active_customers(
        ctx.sales
    ),
    "order_summary": lambda ctx: orders.order_summary(ctx.sales),
    "customer_order_sequence": lambda ctx: orders.customer_order_sequence(ctx.sales),
    "shipping_performance": lambda ctx: orders.shipping_performance(ctx.star),
    "daily_backlog": lambda ctx: orders.daily_backlog(ctx.sales),
    "products_bought_together": lambda ctx: baskets.products_bought_together(ctx.sales),
    "frequent_subcategory_sets": lambda ctx: baskets.frequent_subcategory_sets(
        ctx.sales, ctx.star.dim_products
    ),
    # Approximate aggregates
    "approx_distinct_buyers": lambda ctx: sketches.estimate_buyers(
        sketches.monthly_buyer_sketches(ctx.star)
    ),
    "approx_order_value_quantiles": lambda ctx: sketches.order_value_quantiles(
        ctx.sales
    ),
    "approx_heavy_keys": lambda ctx: sketches.find_heavy_hitters(
        ctx.sales, ["sls_cust_id", "sls_prd_key"]
    ),
    # Audits
    "profile_feeds": lambda ctx: profile_columns(
        {feed: ctx.bronze[feed] for feed in FEEDS}
    ),
    "code_value_audit": lambda ctx: codes.code_value_audit(ctx.bronze),
    "gender_source_conflicts": lambda ctx: codes.gender_source_conflicts(
        ctx.silver[CUSTOMERS], ctx.silver[DEMOGRAPHICS]
    ),
    "dropped_customer_records": lambda ctx: records.dropped_customer_records(
        ctx.bronze[CUSTOMERS]
    ),
    "product_history_audit": lambda ctx: records.product_history_audit(
        ctx.silver[PRODUCTS], ctx.today
    ),
    "sales_repair_audit": lambda ctx: sales.sales_repair_audit(ctx.bronze[SALES]),
    "sales_date_audit": lambda ctx: sales.sales_date_audit({SALES: ctx.bronze[SALES]}),
    "quarantine_sales": lambda ctx: validate_sales(ctx.bronze[SALES]).rejected,
    "repeated_sales_lines": lambda ctx: sales.repeated_sales_lines(ctx.bronze[SALES]),
    "price_outliers": lambda ctx: sales.price_outliers(ctx.sales),
    "layer_reconciliation": lambda ctx: sales.layer_reconciliation(
        ctx.bronze[SALES], ctx.sales, ctx.star
    ),
    "join_key_audit": lambda ctx: keys.join_key_audit(ctx.silver),
    "orphan_key_audit": lambda ctx: keys.orphan_key_audit(ctx.silver),
    "crm_erp_coverage": lambda ctx: keys.crm_erp_coverage(ctx.silver),
    # Identity resolution
    "duplicate_customer_candidates": lambda ctx: duplicates.duplicate_customer_candidates(
        ctx.silver[CUSTOMERS], ctx.silver[DEMOGRAPHICS]
    ),
    "customer_identity_groups": lambda ctx: duplicates.customer_identity_groups(
        ctx.bronze[CUSTOMERS]
    ),
    "link_customer_records": lambda ctx: ctx.linkage().crosswalk(),
    "customer_match_rules": lambda ctx: ctx.linkage().rules(),
    # Models
    "customer_segments": lambda ctx: segments.customer_segments(ctx.sales, ctx.today),
    "repeat_purchase_scores": lambda ctx: propensity.repeat_purchase_scores(
        ctx.sales, ctx.today
    ),
    "late_shipment_scores": lambda ctx: propensity.late_shipment_scores(
        ctx.star, ctx.today
    ),
    "product_recommendations": lambda ctx: recommendations.product_recommendations(
        ctx.sales, ctx.today
    ),
    "demand_forecast": lambda ctx: forecast.demand_forecast(ctx.star, ctx.today),
    "predict_product_category": lambda ctx: categories.predict_product_category(
        ctx.star.dim_products, ctx.today
    ),
    "sales_anomaly_scores": lambda ctx: anomalies.sales_anomaly_scores(
        ctx.sales, ctx.star.dim_products, ctx.star.dim_customers
    ),
}


@dataclass(frozen=True)
class StreamSpec:
    """A streaming load's source extract and the callables that start the query and read its output."""

    extract: str
    start: Callable[[DataFrame, Star, TableSet, str | None], StreamingQuery]
    read: Callable[[TableSet], DataFrame]


STREAMS = {
    "bronze_records": StreamSpec(
        CSV_RECORDS,
        lambda raw, star, target, interval: loads.stream_bronze_records(
            raw, target, interval
        ),
        lambda target: count_records(target.current()),
    ),
    "silver_sales": StreamSpec(
        SALES,
        lambda raw, star, target, interval: loads.stream_silver_sales(
            raw, target, interval
        ),
        lambda target: target.read(SALES),
    ),
    "latest_customers": StreamSpec(
        CUSTOMERS,
        lambda raw, star, target, interval: loads.stream_latest_customers(
            raw, target, interval
        ),
        loads.read_latest_customers,
    ),
    "product_versions": StreamSpec(
        PRODUCTS,
        lambda raw, star, target, interval: loads.stream_product_versions(
            raw, target, interval
        ),
        lambda target: ProductHistory(target).read(),
    ),
    "fact_sales": StreamSpec(
        SALES, loads.stream_fact_sales, lambda target: target.read("fact_sales")
    ),
    "daily_revenue": StreamSpec(
        SALES, loads.stream_daily_revenue, loads.read_daily_revenue
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"starloom.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
