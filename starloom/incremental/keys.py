"""Stable surrogate keys, and key backfills for sales with late-arriving customers.

Gold layer keys are row numbers, which shift whenever a customer or product version is added. Data persisted across
loads must use these stable keys instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.numbering import assign_surrogate_key
from starloom.operators.rows import drop_null_keys, union_all
from starloom.plans.gold import lookup_customer_key
from starloom.sources.snapshots import Store

_SALES_TABLE = "keyed_sales"
_PENDING_COLUMN = "waiting"


class KeyMap:
    """An append-only table that maps each `natural` key value to a surrogate `key`."""

    def __init__(self, store: Store, natural: str, key: str):
        self.natural = natural
        self.key = key
        self._store = store
        self._table = f"{key}s"

    def extend(self, *sources: DataFrame) -> None:
        """Assign the next surrogate keys, in ascending order, to new natural keys in the single-column `sources`."""
        natural_keys = union_all([source.toDF(self.natural) for source in sources])
        new_keys = drop_null_keys(natural_keys, [self.natural]).distinct()
        existing_count = 0
        with self._store.change() as txn:
            if self._table in txn.tables:
                existing = txn.read(self._table)
                new_keys, existing_count = (
                    new_keys.join(existing, self.natural, "left_anti"),
                    existing.count(),
                )
            batch_no = txn.notes[f"{self.key}_batches"] = (
                txn.notes.get(f"{self.key}_batches", 0) + 1
            )
            keyed = assign_surrogate_key(
                new_keys, [self.natural], self.key, first=existing_count + 1
            )
            txn.append(
                self._table,
                keyed.select(self.natural, self.key, F.lit(batch_no).alias("batch_no")),
            )

    def read(self) -> DataFrame:
        """Return each natural key with its surrogate key and the 1-based `batch_no` that added it."""
        return self._store.read(self._table)

    def newest(self) -> DataFrame:
        """Return the key mappings added by the latest batch."""
        return self.read().filter(
            F.col("batch_no") == self._store.current().notes[f"{self.key}_batches"]
        )

    def compare_with_renumbering(self) -> DataFrame:
        """Return each key with the one a full renumbering would assign. `is_new` flags keys added after batch 1."""
        keys = assign_surrogate_key(self.read(), [self.natural], "renumbered_key")
        return keys.select(
            self.natural,
            self.key,
            (F.col("batch_no") > 1).alias("is_new"),
            "renumbered_key",
        )


def customer_keys(store: Store) -> KeyMap:
    """Return the key map for customer ids."""
    return KeyMap(store, "customer_id", "customer_key")


def product_keys(store: Store) -> KeyMap:
    """Return the key map for product numbers. Keys are stable across new versions and category changes."""
    return KeyMap(store, "product_number", "product_key")


class KeyedSales:
    """Sales lines with their stable customer key.

    Lines whose customer isn't known yet are stored in a separate partition, so a backfill reads and rewrites only them.
    """

    def __init__(self, store: Store):
        self._store = store

    def load(self, sales: DataFrame, keys: DataFrame) -> None:
        """Store cleansed sales with the customer keys currently available."""
        with self._store.change() as txn:
            txn.replace(
                _SALES_TABLE,
                _with_customer_key(sales, keys).withColumn("backfilled", F.lit(False)),
                _PENDING_COLUMN,
            )

    def backfill(self, keys: DataFrame) -> None:
        """Backfill customer keys that are now available. Lines that already have a key are unchanged."""
        with self._store.change() as txn:
            pending = txn.read(_SALES_TABLE, [1]).drop("customer_key")
            retried = _with_customer_key(pending, keys).withColumn(
                "backfilled", F.isnotnull("customer_key")
            )
            txn.replace_partitions(_SALES_TABLE, retried, [1])

    def read(self) -> DataFrame:
        """Return all sales lines. `backfilled` flags those whose key was assigned after the initial load."""
        return self._store.read(_SALES_TABLE).drop(_PENDING_COLUMN)


def _with_customer_key(sales: DataFrame, keys: DataFrame) -> DataFrame:
    is_pending = F.isnotnull("sls_cust_id") & F.isnull("customer_key")
    return lookup_customer_key(sales, keys).withColumn(
        _PENDING_COLUMN, is_pending.cast("int")
    )
