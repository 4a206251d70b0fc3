"""Track the extracts processed for each table so that merges are idempotent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from starloom.operators.profiling import fingerprint
from starloom.sources.snapshots import Transaction, Snapshot

logger = logging.getLogger(__name__)


def get_new_extract_id(
    snapshot: Snapshot, table: str, df: DataFrame, delivery_id: str | None
) -> str | None:
    """Return the extract's id, or log a warning and return None if it was already merged into the table.

    The id is based on the sender's `delivery_id`, falling back to a fingerprint of the rows. With the fallback, an
    extract that restores an earlier state using identical rows is indistinguishable from a duplicate delivery.
    """
    extract_id = (
        f"delivery {delivery_id}"
        if delivery_id is not None
        else f"rows {fingerprint(df)}"
    )
    if extract_id not in snapshot.notes[_metadata_key(table)]:
        return extract_id
    logger.warning(
        "%s: skipped an extract that was merged before (%s)", table, extract_id
    )
    return None


def mark_extract_processed(txn: Transaction, table: str, extract_id: str) -> None:
    txn.notes[_metadata_key(table)] = [*txn.notes[_metadata_key(table)], extract_id]


def clear_processed_extracts(txn: Transaction, table: str) -> None:
    txn.notes[_metadata_key(table)] = []


def _metadata_key(table: str) -> str:
    return f"{table}_extracts"
