"""The cleansed customer table, maintained by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.incremental.revisions import (
    get_latest_revision,
    read_current_rows,
    upsert_rows,
    init_revisions,
)
from starloom.plans.silver import silver_customers
from starloom.scratch import pin, release
from starloom.sources.feeds import BRONZE_COLUMNS, CUSTOMERS
from starloom.sources.snapshots import Store

_VALUE_COLUMNS = tuple(BRONZE_COLUMNS[CUSTOMERS])


class CustomerTable:
    """A table with one cleansed row per customer id. A merge writes only inserted and updated rows."""

    def __init__(self, store: Store):
        self._store = store

    def load(self, raw: DataFrame) -> None:
        """Overwrite the table with a full extract."""
        with self._store.change() as txn:
            init_revisions(
                txn,
                CUSTOMERS,
                silver_customers(raw).withColumn("action", F.lit("unchanged")),
                "cst_id",
            )

    def merge(self, raw: DataFrame) -> None:
        """Upsert an extract, updating a customer only if the incoming record is at least as recent as the stored one.

        An incoming record with a null date is treated as the latest. The merge is idempotent.
        """
        old = F.col("old")
        new = F.col("new")
        values = F.struct(*_VALUE_COLUMNS)
        is_current = new["cst_create_date"].isNull() | (
            new["cst_create_date"] >= old["cst_create_date"]
        )
        action = F.when(old.isNull(), "inserted").when(
            is_current & (new != old), "updated"
        )
        incoming = pin(
            silver_customers(raw).select("cst_id", values.alias("new")),
            "arrived-customers",
        )

        with self._store.change() as txn:
            existing = read_current_rows(txn, CUSTOMERS).join(
                incoming, "cst_id", "left_semi"
            )
            joined = incoming.join(
                existing.select("cst_id", values.alias("old")), "cst_id", "left"
            )
            upsert_rows(
                txn,
                CUSTOMERS,
                joined.filter(action.isNotNull()).select(
                    "new.*", action.alias("action")
                ),
            )
        release(incoming)

    def read(self) -> DataFrame:
        """Return all customers with the `merge_action` from the last merge: inserted, updated or unchanged."""
        snapshot = self._store.current()
        action = F.when(
            F.col("revision") == get_latest_revision(snapshot, CUSTOMERS),
            F.col("action"),
        ).otherwise("unchanged")
        return read_current_rows(snapshot, CUSTOMERS).select(
            *_VALUE_COLUMNS, action.alias("merge_action")
        )
