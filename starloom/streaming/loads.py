"""Streaming loads. Each takes a stream of raw rows and a target table set, and returns the running query."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.measures import total
from starloom.incremental.partitions import get_partition_values
from starloom.incremental.products import add_versions
from starloom.incremental.revisions import (
    read_current_rows,
    upsert_rows,
    init_revisions,
)
from starloom.jobs.records import route_records
from starloom.operators.joins import lookup_join
from starloom.plans.gold import fact_sales
from starloom.plans.silver import (
    latest_customer_records,
    validate_sales,
    silver_sales,
    standardize_customers,
)
from starloom.plans.star import Star
from starloom.scratch import pin, release
from starloom.session import run_concurrently
from starloom.sources.feeds import CUSTOMERS, QUARANTINE, SALES
from starloom.sources.snapshots import Transaction, TableSet
from starloom.streaming.sink import start_stream

_DAILY_REVENUE = "daily_revenue"
_YEAR_COLUMN = "order_year"


def stream_bronze_records(
    records: DataFrame, target: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Append incoming CSV records to their feeds' typed tables and quarantine malformed records."""
    return start_stream(
        records,
        target,
        lambda txn, batch_df: _append(txn, route_records(batch_df)),
        interval,
    )


def stream_silver_sales(
    raw: DataFrame, target: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Append cleansed sales lines to the sales table and quarantine those that would abort a load."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        accepted, rejected = validate_sales(batch_df)
        _append(txn, {SALES: accepted, QUARANTINE: rejected})

    return start_stream(raw, target, process_batch, interval)


def stream_latest_customers(
    raw: DataFrame, target: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each customer. It is stored raw, since raw values break ties with later records.

    Each micro-batch writes one row per customer in that batch.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if CUSTOMERS not in txn.tables:
            init_revisions(txn, CUSTOMERS, latest_customer_records(batch_df), "cst_id")
            return
        incoming = pin(latest_customer_records(batch_df), "arrived-customers")
        existing = (
            read_current_rows(txn, CUSTOMERS)
            .join(incoming, "cst_id", "left_semi")
            .drop("revision")
        )
        upsert_rows(
            txn, CUSTOMERS, latest_customer_records(existing.unionByName(incoming))
        )
        release(incoming)

    return start_stream(raw, target, process_batch, interval)


def read_latest_customers(source: TableSet) -> DataFrame:
    """Read and cleanse the customer records maintained by `stream_latest_customers`."""
    return standardize_customers(
        read_current_rows(source.current(), CUSTOMERS).drop("revision")
    )


def stream_product_versions(
    raw: DataFrame, target: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Merge incoming versions into a `ProductHistory`, updating the end dates of adjacent versions."""
    return start_stream(raw, target, add_versions, interval)


def stream_fact_sales(
    raw: DataFrame, star: Star, target: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Append sales lines to the fact table, making `target` a star schema for `starloom.jobs.export.read_star`.

    The dimensions of `star` are stored on the first run. Restarts reuse them, so surrogate keys stay consistent.
    """
    if "dim_customers" not in target.current().tables:
        with target.change() as txn:
            run_concurrently(
                target.spark,
                lambda: txn.replace("dim_customers", star.dim_customers),
                lambda: txn.replace("dim_products", star.dim_products),
            )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        dimensions = txn.read("dim_products"), txn.read("dim_customers")
        txn.append("fact_sales", fact_sales(silver_sales(batch_df), *dimensions))

    return start_stream(raw, target, process_batch, interval)


def stream_daily_revenue(
    raw: DataFrame, star: Star, target: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate sales by order date and country, including arbitrarily late data.

    A customer-to-country lookup is stored on the first run. It uses each customer's first dimension row in `star`,
    so that sales lines are not double-counted.
    """
    if "countries" not in target.current().tables:
        # A customer's dimension rows are numbered by country first, nulls last, so min gives the first row's country.
        first_country = F.min("country").alias("country")
        target.replace(
            {
                "countries": star.customer_attributes()
                .groupBy("customer_id")
                .agg(first_country)
            }
        )

    measures = {
        "line_count": F.count("*"),
        "revenue": total("sls_sales"),
        "units": total("sls_quantity"),
    }

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy("order_date", "country", _YEAR_COLUMN).agg(
            *[F.sum(name).alias(name) for name in measures]
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Pre-aggregate to one row per customer and day to avoid skew in the join.
        per_customer = (
            silver_sales(batch_df)
            .groupBy(
                "sls_cust_id",
                F.col("sls_order_dt").alias("order_date"),
                F.year("sls_order_dt").alias(_YEAR_COLUMN),
            )
            .agg(*[measure.alias(name) for name, measure in measures.items()])
        )
        countries = txn.read("countries")
        incoming = sum_measures(
            lookup_join(
                per_customer,
                countries,
                "sls_cust_id",
                "customer_id",
                ["country"],
                hot={},
            )
        )
        try:
            _upsert(txn, _DAILY_REVENUE, incoming.persist(), _YEAR_COLUMN, sum_measures)
        finally:
            incoming.unpersist()

    return start_stream(raw, target, process_batch, interval)


def read_daily_revenue(source: TableSet) -> DataFrame:
    """Read the totals maintained by `stream_daily_revenue`."""
    return source.read(_DAILY_REVENUE).drop(_YEAR_COLUMN)


def _append(txn: Transaction, tables: dict[str, DataFrame]) -> None:
    run_concurrently(
        txn.spark, *[partial(txn.append, name, df) for name, df in tables.items()]
    )


def _upsert(
    txn: Transaction,
    name: str,
    incoming: DataFrame,
    partition_by: str,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions present in `incoming` with `merge` applied to their existing and incoming rows."""
    if name not in txn.tables:
        txn.replace(name, merge(incoming), partition_by)
        return
    affected_partitions = get_partition_values(incoming, partition_by)
    txn.replace_partitions(
        name,
        merge(txn.read(name, affected_partitions).unionByName(incoming)),
        affected_partitions,
    )
