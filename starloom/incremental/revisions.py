"""Merge-on-read tables in which upserts are appended, so a merge writes only the rows it changes.

Each row stores the revision that wrote it, and a companion table lists the keys replaced by each revision. Readers
filter out rows superseded by a later revision of their key until compaction removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.skew import ROW_POSITION_HASH_SQL
from starloom.session import input_bytes
from starloom.sources.snapshots import Transaction, Snapshot, TableSet

# Target number of input bytes per compacted file.
_TARGET_FILE_BYTES = 1 << 28


def init_revisions(txn: Transaction, table: str, df: DataFrame, key: str) -> None:
    """Overwrite the table with `df` at revision 0. `key` is a non-null SQL expression that need not be unique."""
    txn.replace(table, df.withColumn("revision", F.lit(0)))
    txn.create(
        _replaced_keys_table(table),
        {"key": df.selectExpr(key).dtypes[0][1], "revision": "int"},
    )
    txn.notes[_metadata_key(table)] = {"key": key, "last": 0}


def upsert_rows(
    txn: Transaction, table: str, df: DataFrame, replacing: DataFrame | None = None
) -> None:
    """Append `df` as a new revision, superseding all stored rows whose key is in `replacing` (default: `df`)."""
    metadata = txn.notes[_metadata_key(table)]
    previous_folder_count = len(txn.tables[table].folders)
    revision = F.lit(metadata["last"] + 1).alias("revision")
    txn.append(table, df.select("*", revision))
    if replacing is None:
        replacing = txn.read_folders(
            table, txn.tables[table].folders[previous_folder_count:]
        )
    txn.append(
        _replaced_keys_table(table),
        replacing.select(F.expr(metadata["key"]).alias("key"), revision).distinct(),
    )
    txn.notes[_metadata_key(table)] = metadata | {"last": metadata["last"] + 1}


def get_latest_revision(snapshot: Snapshot, table: str) -> int:
    """Return the table's latest revision number, which is 0 after the initial load."""
    return snapshot.notes[_metadata_key(table)]["last"]


def read_current_rows(snapshot: Snapshot, table: str) -> DataFrame:
    """Return the rows that have not been superseded, each with the `revision` that wrote it."""
    df = snapshot.read(table)
    if not snapshot.tables[_replaced_keys_table(table)].folders:
        return df
    latest_revisions = (
        snapshot.read(_replaced_keys_table(table))
        .groupBy("key")
        .agg(F.max("revision").alias("_newest"))
    )
    keyed = df.withColumn(
        "_revised", F.expr(snapshot.notes[_metadata_key(table)]["key"])
    )
    joined = lookup_join(
        keyed,
        latest_revisions,
        "_revised",
        "key",
        ["_newest"],
        spread_by=[F.expr(ROW_POSITION_HASH_SQL)],
    )
    return joined.filter(F.col("revision") >= F.zeroifnull("_newest")).select(
        *df.columns
    )


def compact_tables(store: TableSet) -> None:
    """Drop superseded rows from merge-on-read tables and compact small files in the rest. Readers are unaffected."""
    for table in store.current().tables:
        if _replaced_keys_table(table) not in store.current().tables:
            store.compact(table)
        elif store.current().tables[_replaced_keys_table(table)].folders:
            with store.change() as txn:
                num_files = input_bytes(txn.read(table)) // _TARGET_FILE_BYTES + 1
                txn.replace(table, read_current_rows(txn, table).repartition(num_files))
                txn.create(
                    _replaced_keys_table(table),
                    txn.tables[_replaced_keys_table(table)].columns,
                )


def _replaced_keys_table(table: str) -> str:
    return f"{table}_replaced_keys"


def _metadata_key(table: str) -> str:
    return f"{table}_revisions"
