"""Incremental maintenance of cleansed sales and their monthly summary for new, late-arriving and restated orders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.incremental.extracts import (
    clear_processed_extracts,
    get_new_extract_id,
    mark_extract_processed,
)
from starloom.incremental.partitions import get_partition_values
from starloom.operators.joins import split_by_key_match
from starloom.operators.rows import union_all
from starloom.operators.skew import is_broadcastable
from starloom.plans.silver import validate_sales, silver_sales
from starloom.scratch import pin, release
from starloom.session import run_concurrently
from starloom.sources.feeds import QUARANTINE, REJECTED_SALES_COLUMNS, SALES
from starloom.sources.snapshots import Transaction, PartitionValue, Store

MONTH_COLUMN = "order_month"
SUMMARY_TABLE = "monthly_summary"

_MEASURES = ("line_count", "revenue", "units")


class SalesTable:
    """Sales lines partitioned by order month.

    A merge rewrites only the partitions with deleted rows. Partitions with only inserts get new files appended,
    regardless of age. `add_columns` can enrich the cleansed lines before the write, for example with surrogate keys.

    If that requires a shuffle, `add_and_cluster` can avoid a second one during a full load: it adds the same columns
    plus the order month, and returns the lines clustered by month.
    """

    def __init__(
        self,
        store: Store,
        add_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
        add_and_cluster: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._store = store
        self._add_columns = add_columns
        self._add_and_gather = add_and_cluster

    def load(
        self, raw_df: DataFrame, with_summary: bool = False, forgiving: bool = False
    ) -> None:
        """Overwrite the table from a full extract. Invalid lines fail the load, or are quarantined if `forgiving`.

        Once enabled, the summary is updated by every later load and merge.
        """
        sales_df = (
            validate_sales(raw_df).accepted if forgiving else silver_sales(raw_df)
        )
        with self._store.change() as txn:
            txn.replace(SALES, self._in_months(sales_df), MONTH_COLUMN)
            if with_summary or SUMMARY_TABLE in txn.tables:
                txn.replace(
                    SUMMARY_TABLE,
                    _rebalance_by_month(_summarize(txn.read(SALES))),
                    MONTH_COLUMN,
                )
            txn.create(QUARANTINE, REJECTED_SALES_COLUMNS)
            if forgiving:
                txn.append(QUARANTINE, validate_sales(raw_df).rejected)
            clear_processed_extracts(txn, SALES)

    def merge(self, raw_df: DataFrame, delivery_id: str | None = None) -> bool:
        """Upsert an extract by order number: replace matching orders, regardless of date, and insert the other lines.

        Invalid lines are quarantined and replace nothing. Sales, quarantine and summary are updated atomically.
        An already processed extract is skipped (see `get_new_extract_id`), since its lines without an order number
        would otherwise be duplicated. Returns whether the extract was merged.
        """
        extract_id = get_new_extract_id(
            self._store.current(), SALES, raw_df, delivery_id
        )
        if not extract_id:
            return False
        valid_df, rejected_df = validate_sales(raw_df)
        inserted_df = pin(self._as_stored(valid_df), "added")
        # Materialized separately, the order numbers may be small enough to broadcast even when the full rows are not.
        orders_df = (
            inserted_df
            if is_broadcastable(inserted_df)
            else pin(inserted_df.select("sls_ord_num").distinct(), "sent-orders")
        )
        with self._store.change() as txn:
            # Only the order number column is scanned in partitions with no deletes.
            restated_df, _ = split_by_key_match(
                txn.read(SALES), orders_df, "sls_ord_num"
            )
            restated_months = get_partition_values(restated_df, MONTH_COLUMN)
            deleted_df, retained_df = split_by_key_match(
                txn.read(SALES, restated_months), orders_df, "sls_ord_num"
            )
            run_concurrently(
                txn.spark,
                lambda: txn.replace_partitions(
                    SALES,
                    _rebalance_by_month(retained_df.unionByName(inserted_df)),
                    restated_months,
                ),
                lambda: txn.append(QUARANTINE, rejected_df),
                lambda: _update_summary(txn, inserted_df, deleted_df, restated_months),
            )
            mark_extract_processed(txn, SALES, extract_id)
        release(*{inserted_df, orders_df})
        return True

    def lines(self) -> DataFrame:
        """Return all sales lines in the silver schema."""
        return self._store.read(SALES).drop(MONTH_COLUMN)

    def rejected(self) -> DataFrame:
        """Return the quarantined raw lines with their rejection reason."""
        return self._store.read(QUARANTINE)

    def summary(self) -> DataFrame:
        """Return line count, revenue and units per order month and product number."""
        return self._store.read(SUMMARY_TABLE)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return with_month(self._add_columns(df))

    def _in_months(self, df: DataFrame) -> DataFrame:
        return (
            self._add_and_gather(df)
            if self._add_and_gather
            else _rebalance_by_month(self._as_stored(df))
        )


def with_month(df: DataFrame) -> DataFrame:
    """Add the order month partition column to cleansed sales lines."""
    return df.withColumn(MONTH_COLUMN, F.trunc("sls_order_dt", "month"))


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid writing a small file per task. Large months are still split across tasks."""
    return df.hint("rebalance", MONTH_COLUMN)


def _summarize(df: DataFrame, sign: int = 1) -> DataFrame:
    measures = [F.count("*"), total("sls_sales"), total("sls_quantity")]
    grouped = df.groupBy(MONTH_COLUMN, F.col("sls_prd_key").alias("product_number"))
    return grouped.agg(
        *[(measure * sign).alias(name) for measure, name in zip(measures, _MEASURES)]
    )


def _update_summary(
    txn: Transaction,
    inserted_df: DataFrame,
    deleted_df: DataFrame,
    restated_months: list[PartitionValue],
) -> None:
    """Apply insert and delete deltas to the affected months' totals instead of recomputing them."""
    if SUMMARY_TABLE not in txn.tables:
        return
    affected_months = {
        *restated_months,
        *get_partition_values(inserted_df, MONTH_COLUMN),
    }
    combined_df = union_all(
        [
            txn.read(SUMMARY_TABLE, affected_months),
            _summarize(inserted_df),
            _summarize(deleted_df, sign=-1),
        ]
    )
    totals_df = combined_df.groupBy(MONTH_COLUMN, "product_number").agg(
        *[F.sum(name).alias(name) for name in _MEASURES]
    )
    txn.replace_partitions(
        SUMMARY_TABLE,
        _rebalance_by_month(totals_df.filter(F.col("line_count") > 0)),
        affected_months,
    )
