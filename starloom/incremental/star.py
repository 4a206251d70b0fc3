"""An incrementally updated star schema, for warehouses that are too large to reload every day.

It differs from the gold layer to support a materialized fact table:

- Surrogate keys are stable, so rows from earlier extracts need no rewrite.
- Each dimension has one row per key, so the fact table has exactly one row per sales line.
- A late-arriving customer or product gets a surrogate key as soon as a sale references it, with a placeholder dimension
  row flagged `is_inferred`. Its record later populates that row without updating any fact rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.incremental.customers import CustomerTable
from starloom.incremental.keys import KeyMap, customer_keys, product_keys
from starloom.incremental.products import ProductHistory
from starloom.incremental.revisions import (
    read_current_rows,
    upsert_rows,
    init_revisions,
)
from starloom.incremental.sales import MONTH_COLUMN, SalesTable, with_month
from starloom.operators.history import latest_per_key
from starloom.operators.joins import split_by_key_match
from starloom.operators.rows import drop_null_keys, select_rename, union_all
from starloom.operators.skew import is_broadcastable
from starloom.plans import gold
from starloom.plans.silver import cleanse, standardize_products
from starloom.plans.star import StoredStar
from starloom.scratch import pin, release
from starloom.session import run_concurrently
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    ERP_FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Tables,
)
from starloom.sources.snapshots import (
    Transaction,
    NotStoredError,
    Snapshot,
    Store,
    TableSet,
)

# Column holding the snapshot version in which a sales line was inserted.
ADDED_IN = "added_in_version"

# ERP feed -> (ERP join key, CRM feed, CRM join key, natural key of the target dimension).
_ERP_LINKS = {
    DEMOGRAPHICS: ("cid", CUSTOMERS, "cst_key", "cst_id"),
    LOCATIONS: ("cid", CUSTOMERS, "cst_key", "cst_id"),
    CATEGORIES: ("id", PRODUCTS, "cat_id", "prd_key"),
}


class IncrementalStar:
    """The cleansed feeds, both key maps, both dimensions and the fact table, all updated in one transaction."""

    def __init__(self, store: TableSet):
        self._store = store

    def load(self, bronze: Tables, as_of: date) -> None:
        """Run a full load of the six raw feeds, preserving existing surrogate keys and quarantining invalid sales."""
        silver = cleanse(bronze, as_of)
        with self._store.change() as txn:
            run_concurrently(
                txn.spark,
                lambda: _prepare_keyed_sales(txn, bronze).load(
                    bronze[SALES], forgiving=True
                ),
                lambda: CustomerTable(txn).load(bronze[CUSTOMERS]),
                lambda: ProductHistory(txn).load(bronze[PRODUCTS]),
                *[partial(_load_erp, txn, feed, silver[feed]) for feed in ERP_FEEDS],
            )
            _write_dimensions(txn)

    def merge(
        self,
        delta: Tables,
        delivery_id: str | None = None,
        erp_feeds: Collection[str] = (),
        as_of: date | None = None,
    ) -> list[str]:
        """Merge the next raw extracts of the three CRM feeds and any `erp_feeds`. `as_of` defaults to today.

        ERP rows replace all existing rows with the same cleansed ID; rows with a null ID are ignored. Only the
        affected dimension rows are written.

        The merge is idempotent. Returns the feeds whose extracts were skipped as already processed, identified
        by `delivery_id` if given and by their content otherwise.
        """
        if SALES not in self._store.current().tables:
            raise NotStoredError(
                f"No star has been loaded under {self._store.root}, so there is nothing to merge into"
            )
        cleansed = cleanse(delta, as_of or date.today())
        with self._store.change() as txn:
            affected_keys = {
                CUSTOMERS: [delta[CUSTOMERS].select("cst_id")],
                PRODUCTS: [
                    standardize_products(
                        ProductHistory(txn).touched_by(delta[PRODUCTS])
                    ).select("prd_key")
                ],
            }
            sales_merged, products_merged, *_ = run_concurrently(
                txn.spark,
                lambda: _prepare_keyed_sales(txn, delta).merge(
                    delta[SALES], delivery_id
                ),
                lambda: ProductHistory(txn).merge(delta[PRODUCTS], delivery_id),
                lambda: CustomerTable(txn).merge(delta[CUSTOMERS]),
                *[partial(_merge_erp, txn, feed, cleansed[feed]) for feed in erp_feeds],
            )
            silver = _silver(txn)
            for feed in erp_feeds:
                erp_key, crm_feed, crm_key, natural_key = _ERP_LINKS[feed]
                erp_df = cleansed[feed].withColumnRenamed(erp_key, crm_key)
                affected_keys[crm_feed].append(
                    split_by_key_match(silver[crm_feed], erp_df, crm_key)[0].select(
                        natural_key
                    )
                )
            _write_dimensions(
                txn,
                union_all(affected_keys[CUSTOMERS]),
                union_all(affected_keys[PRODUCTS]),
            )
        return [
            feed
            for feed, merged in {PRODUCTS: products_merged, SALES: sales_merged}.items()
            if not merged
        ]

    def read(self) -> StoredStar:
        """Return a consistent snapshot of the dimension and fact tables for reporting."""
        return read_stored_star(self._store.current(), F.lit(True))

    def silver(self) -> Tables:
        """Return the six cleansed tables, including all merged extracts."""
        return _silver(self._store)


def read_stored_star(snapshot: Snapshot, sales_filter: Column) -> StoredStar:
    """Read the star schema from a snapshot, keeping the sales lines that match `sales_filter`."""
    dimensions = [
        read_current_rows(snapshot, name).drop("revision")
        for name in ("dim_customers", "dim_products")
    ]
    return StoredStar(
        *dimensions,
        select_rename(
            snapshot.read(SALES).filter(sales_filter),
            gold.FACT_COLUMNS | {MONTH_COLUMN: MONTH_COLUMN},
        ),
    )


def _silver(store: Store) -> Tables:
    crm_readers: dict[str, Callable[[], DataFrame]] = {
        CUSTOMERS: lambda: CustomerTable(store).read().drop("merge_action"),
        PRODUCTS: lambda: ProductHistory(store).read(),
        SALES: lambda: SalesTable(store)
        .lines()
        .drop("product_key", "customer_key", ADDED_IN),
    }

    def read_feed(feed: str) -> DataFrame:
        return (
            crm_readers[feed]()
            if feed in crm_readers
            else read_current_rows(store.current(), feed).drop("revision")
        )

    return Tables(read_feed)


def _prepare_keyed_sales(txn: Transaction, raw_tables: Tables) -> SalesTable:
    """Assign surrogate keys to an extract's natural keys, and return a sales table that adds them to new lines."""
    customer_map = customer_keys(txn)
    product_map = product_keys(txn)
    sales_df = raw_tables[SALES]
    run_concurrently(
        txn.spark,
        lambda: customer_map.extend(
            raw_tables[CUSTOMERS].select("cst_id"), sales_df.select("sls_cust_id")
        ),
        lambda: product_map.extend(
            standardize_products(raw_tables[PRODUCTS]).select("prd_key"),
            sales_df.select("sls_prd_key"),
        ),
    )

    def add_columns(df: DataFrame) -> DataFrame:
        return gold.lookup_keys(df, product_map.read(), customer_map.read()).withColumn(
            ADDED_IN, F.lit(txn.version)
        )

    def add_and_cluster(df: DataFrame) -> DataFrame:
        keyed_df = gold.lookup_keys_and_cluster(
            with_month(df), product_map.read(), customer_map.read(), MONTH_COLUMN
        )
        return keyed_df.select(
            *df.columns,
            product_map.key,
            customer_map.key,
            F.lit(txn.version).alias(ADDED_IN),
            MONTH_COLUMN,
        )

    return SalesTable(
        txn,
        add_columns,
        None if is_broadcastable(customer_map.read()) else add_and_cluster,
    )


def _load_erp(txn: Transaction, feed: str, rows: DataFrame) -> None:
    erp_key, *_ = _ERP_LINKS[feed]
    init_revisions(txn, feed, rows, key=f"coalesce('+' || {erp_key}, '-')")


def _merge_erp(txn: Transaction, feed: str, rows: DataFrame) -> None:
    erp_key, *_ = _ERP_LINKS[feed]
    upsert_rows(txn, feed, drop_null_keys(rows, [erp_key]))


def _write_dimensions(
    txn: Transaction,
    customer_ids_df: DataFrame | None = None,
    product_numbers_df: DataFrame | None = None,
) -> None:
    """Write both dimensions in full, or upsert only the rows for the given natural keys and newly assigned keys."""
    silver = _silver(txn)

    def build_customer_attributes(customers_df: DataFrame) -> DataFrame:
        attributes_df = gold.customer_attributes(
            customers_df, silver[DEMOGRAPHICS], silver[LOCATIONS]
        )
        return latest_per_key(attributes_df, ["customer_id"], "create_date")

    def build_product_attributes(versions_df: DataFrame) -> DataFrame:
        return latest_per_key(
            gold.product_attributes(versions_df, silver[CATEGORIES]),
            ["product_number"],
            "start_date",
        )

    def write_dimension(
        name: str,
        key_map: KeyMap,
        feed: str,
        build_attributes: Callable,
        changed_keys_df: DataFrame | None,
    ) -> None:
        if changed_keys_df is None:
            init_revisions(
                txn,
                name,
                _build_dimension_rows(
                    key_map, key_map.read(), build_attributes(silver[feed])
                ),
                key_map.key,
            )
            return
        affected_keys_df = pin(
            changed_keys_df.union(key_map.newest().select(key_map.natural)).distinct(),
            "touched-keys",
        )
        source_df = pin(
            split_by_key_match(
                silver[feed], affected_keys_df, *affected_keys_df.columns
            )[0],
            "touched-rows",
        )
        keys_df = key_map.read().join(
            affected_keys_df.toDF(key_map.natural), key_map.natural, "left_semi"
        )
        upsert_rows(
            txn,
            name,
            _build_dimension_rows(key_map, keys_df, build_attributes(source_df)),
        )
        release(affected_keys_df, source_df)

    run_concurrently(
        txn.spark,
        lambda: write_dimension(
            "dim_customers",
            customer_keys(txn),
            CUSTOMERS,
            build_customer_attributes,
            customer_ids_df,
        ),
        lambda: write_dimension(
            "dim_products",
            product_keys(txn),
            PRODUCTS,
            build_product_attributes,
            product_numbers_df,
        ),
    )


def _build_dimension_rows(
    key_map: KeyMap, keys_df: DataFrame, attributes_df: DataFrame
) -> DataFrame:
    flagged_df = attributes_df.withColumn("is_inferred", F.lit(False))
    return (
        keys_df.join(flagged_df, key_map.natural, "left")
        .fillna(True, ["is_inferred"])
        .select(key_map.key, *flagged_df.columns)
    )
