"""Compact tables fragmented by merges and report their storage usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.incremental.customers import CustomerTable
from starloom.incremental.products import ProductHistory
from starloom.incremental.revisions import compact_tables
from starloom.incremental.sales import SalesTable
from starloom.operators.profiling import table_totals
from starloom.operators.rows import union_all
from starloom.sources.feeds import CUSTOMERS, PRODUCTS, SALES, to_ddl
from starloom.sources.snapshots import TableSet


def compact_merged_tables(store: TableSet, keep_versions: int = 1) -> DataFrame:
    """Compact the merged customer, product and sales tables, delete superseded files, and return per-table statistics.

    Readers switch to a compacted table atomically and see the same rows. Nothing is deleted before the switch, so an
    interrupted run is safe to retry. Files written by another process are not deleted (see
    `TableSet.discard_superseded`); they cause `stored_rows` to exceed `row_count`.
    """
    readers = {
        CUSTOMERS: lambda: CustomerTable(store).read().drop("merge_action"),
        PRODUCTS: ProductHistory(store).read,
        SALES: SalesTable(store).lines,
    }
    files_before = {name: _count_files(store, name) for name in readers}
    compact_tables(store)
    store.discard_superseded(keep_versions)

    def build_report(name: str) -> DataFrame:
        storage_stats = {
            "stored_rows": _count_stored_rows(store, name),
            "files_before": files_before[name],
            "files_after": _count_files(store, name),
        }
        totals = (
            table_totals(readers[name]())
            .drop("amount_total")
            .select(F.lit(name).alias("table_name"), "*")
        )
        return totals.withColumns(
            {
                column: F.lit(count).cast("long")
                for column, count in storage_stats.items()
            }
        )

    return union_all([build_report(name) for name in readers])


def _count_files(store: TableSet, name: str) -> int:
    reader = store.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load(f"{store.root}/{name}").count()


def _count_stored_rows(store: TableSet, name: str) -> int:
    reader = store.spark.read.schema(to_ddl(store.current().tables[name].columns))
    return reader.parquet(f"{store.root}/{name}", recursiveFileLookup=True).count()
