"""Incrementally maintained product history that supports out-of-order versions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.incremental.extracts import (
    clear_processed_extracts,
    get_new_extract_id,
    mark_extract_processed,
)
from starloom.incremental.revisions import (
    read_current_rows,
    upsert_rows,
    init_revisions,
)
from starloom.operators.history import close_validity_ranges
from starloom.operators.joins import split_by_key_match
from starloom.plans.silver import standardize_products
from starloom.scratch import pin, release
from starloom.sources.feeds import BRONZE_COLUMNS, PRODUCTS
from starloom.sources.snapshots import Transaction, Store

_RAW_COLUMNS = tuple(BRONZE_COLUMNS[PRODUCTS])
# Hashing makes the key null-safe. A collision only recomputes another product's validity ranges, with the same result.
_PRODUCT_KEY_EXPR = "xxhash64(prd_key)"


def apply_corrections(versions: DataFrame, delta: DataFrame) -> DataFrame:
    """Return all rows of `delta` plus the existing raw versions whose `prd_id` is not in `delta`."""
    _, unmatched = split_by_key_match(versions, delta, "prd_id")
    return unmatched.unionByName(delta)


class ProductHistory:
    """All product versions with their validity ranges.

    Versions are stored raw beside their derived end, because histories are grouped and ordered by raw values that
    cleansing would lose. Only the products that an extract touches have their ranges closed and written anew.
    """

    def __init__(self, store: Store):
        self._store = store

    def load(self, raw: DataFrame) -> None:
        """Overwrite the table with a full extract."""
        with self._store.change() as txn:
            _start(txn, raw)

    def merge(self, delta: DataFrame, delivery_id: str | None = None) -> bool:
        """Upsert an extract's versions by `prd_id` and return whether the extract was applied.

        An extract that was already merged is skipped (see `get_new_extract_id`), because its versions with a null id
        would otherwise be duplicated.
        """
        extract_id = get_new_extract_id(
            self._store.current(), PRODUCTS, delta, delivery_id
        )
        if extract_id:
            keys = pin(self.touched_by(delta).select("prd_key"), "touched-products")
            with self._store.change() as txn:
                _update_versions(
                    txn, keys, lambda versions: apply_corrections(versions, delta)
                )
                mark_extract_processed(txn, PRODUCTS, extract_id)
            release(keys)
        return bool(extract_id)

    def touched_by(self, delta: DataFrame) -> DataFrame:
        """Return the raw versions in `delta` and the stored versions they would replace."""
        matched, _ = split_by_key_match(
            read_current_rows(self._store.current(), PRODUCTS).select(*_RAW_COLUMNS),
            delta,
            "prd_id",
        )
        return matched.unionByName(delta)

    def read(self) -> DataFrame:
        """Return the product history in the silver schema."""
        return standardize_products(
            read_current_rows(self._store.current(), PRODUCTS).withColumn(
                "prd_end_dt", F.col("valid_to")
            )
        )


def add_versions(txn: Transaction, raw: DataFrame) -> None:
    """Insert versions into the history without replacing existing ones, creating the table if needed."""
    if PRODUCTS in txn.tables:
        _update_versions(
            txn, raw.select("prd_key"), lambda versions: versions.unionByName(raw)
        )
    else:
        _start(txn, raw)


def _start(txn: Transaction, raw: DataFrame) -> None:
    init_revisions(txn, PRODUCTS, _with_valid_to(raw), _PRODUCT_KEY_EXPR)
    clear_processed_extracts(txn, PRODUCTS)


def _update_versions(
    txn: Transaction, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `transform` to the raw versions of the products in `keys` and replace them with the result."""
    hashed = [
        df.withColumn("product", F.expr(_PRODUCT_KEY_EXPR))
        for df in (read_current_rows(txn, PRODUCTS), keys)
    ]
    versions = pin(
        split_by_key_match(*hashed, "product")[0].select(*_RAW_COLUMNS),
        "touched-versions",
    )
    upsert_rows(txn, PRODUCTS, _with_valid_to(transform(versions)), replacing=keys)
    release(versions)


def _with_valid_to(raw: DataFrame) -> DataFrame:
    return close_validity_ranges(
        raw.select(*_RAW_COLUMNS), ["prd_key"], "prd_start_dt", "valid_to"
    )
