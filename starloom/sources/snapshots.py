"""Versioned Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes the old files first, so a failed write loses the table. Here a transaction only
writes new folders, and commits by creating one small manifest that lists the folders of every table:

    <root>/<table>/load=<id>/[<column>=<value>/]*.parquet
    <root>/_versions/<number>.json

Readers get snapshot isolation, and a failed job's writes are never visible. Each root should have a single
writer at a time; a transaction fails on commit if another writer has committed since it began.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import SharedPath
from starloom.scratch import scratch_path
from starloom.session import create_local_dataframe, run_concurrently
from starloom.sources.feeds import Columns, to_ddl

PartitionValue = int | date | None

# Data folders written by this process. Cleanup never deletes any others.
_OWN_FOLDERS: set[str] = set()


class NotStoredError(LookupError):
    """Raised when a table is read before the job that writes it has run."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data folders, with paths relative to the table directory."""

    columns: Columns
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None

    def folders_of(self, values: Collection[PartitionValue]) -> list[str]:
        """Return the data folders for the given partition values."""
        names = {
            f"{self.partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            for value in values
        }
        return [folder for folder in self.folders if _partition_of(folder) in names]


@dataclass
class Snapshot:
    """One version of a set of tables. `notes` holds the metadata committed with it, such as job progress."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def read(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if name not in self.tables:
            raise NotStoredError(f"No table {name} has been stored under {self.root}")
        table = self.tables[name]
        return self.read_folders(
            name, table.folders if partitions is None else table.folders_of(partitions)
        )

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read the given data folders of a table."""
        table = self.tables[name]
        if not folders:
            return create_local_dataframe(self.spark, [], to_ddl(table.columns))
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(to_ddl(table.columns)).option(
            "basePath", base_path
        )
        return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
            *table.columns
        )


@dataclass
class Transaction(Snapshot):
    """The next, uncommitted version. It reads its own writes, which are not yet visible to other readers.

    Different tables may be written from different threads. A transaction can also be passed in place of its
    `TableSet`, so that several jobs that would otherwise commit separately share one atomic commit.
    """

    written: list[SharedPath] = field(default_factory=list)

    def current(self) -> Snapshot:
        """Return this transaction's view of the tables, including uncommitted writes."""
        return self

    def change(self) -> AbstractContextManager[Transaction]:
        """Return a context manager that reuses this transaction without committing it."""
        return nullcontext(self)

    def create(
        self, name: str, columns: Columns, partition_by: str | None = None
    ) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        self.tables[name] = StoredTable(columns, [], partition_by)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table with `df`. `partition_by` names an integer or date column."""
        self.create(name, dict(df.dtypes), partition_by)
        self.append(name, df)

    def replace_partitions(
        self, name: str, df: DataFrame, values: Collection[PartitionValue]
    ) -> None:
        """Overwrite the given partitions with `df`. Other partitions keep their files."""
        self.replace_folders(name, df, self.tables[name].folders_of(values))

    def replace_folders(
        self, name: str, df: DataFrame, folders: Collection[str]
    ) -> None:
        """Replace the rows in the given folders with `df`. The old folders are retained for earlier versions."""
        table = self.tables[name]
        self.tables[name] = StoredTable(
            table.columns, sorted(set(table.folders) - set(folders)), table.partition_by
        )
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it doesn't exist.

        Each task writes a file to every partition that it has rows for. Rebalance `df` if it spans many partitions.
        """
        table = self.tables.get(name) or StoredTable(dict(df.dtypes))
        if dict(df.dtypes) != table.columns:
            raise ValueError(
                f"{name} has the columns {table.columns}, not {dict(df.dtypes)}"
            )
        load_dir = f"load={uuid.uuid4()}"
        target = SharedPath(self.spark, f"{self.root}/{name}/{load_dir}")
        self.written.append(target)
        if table.partition_by:
            df.write.partitionBy(table.partition_by).parquet(str(target))
            folders = [
                f"{load_dir}/{entry}"
                for entry in target.names()
                if entry.startswith(f"{table.partition_by}=")
            ]
        else:
            df.write.parquet(str(target))
            folders = [load_dir]
        _OWN_FOLDERS.update([f"{self.root}/{name}/{folder}" for folder in folders])
        self.tables[name] = StoredTable(
            table.columns, [*table.folders, *folders], table.partition_by
        )


class TableSet:
    """A set of tables versioned together under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = SharedPath(spark, f"{self.root}/_versions")
        self._seen: Snapshot | None = None

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. Use a single snapshot for consistent reads across tables."""
        if self._seen is None or self._manifest(self._seen.version + 1).exists():
            versions = [
                int(name.removesuffix(".json"))
                for name in self._versions.names()
                if name.endswith(".json")
            ]
            self._seen = (
                self.at(max(versions)) if versions else Snapshot(self.spark, self.root)
            )
        return self._seen

    def at(self, version: int) -> Snapshot:
        """Return the snapshot of a committed version. Version numbers start at 1."""
        manifest = json.loads(self._manifest(version).read_text())
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.current().read(name)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables concurrently and commit them atomically."""
        with self.change() as txn:
            run_concurrently(
                self.spark,
                *[partial(txn.replace, name, df) for name, df in tables.items()],
            )

    def compact(self, name: str) -> None:
        """Compact a table, or only those partitions that appends have fragmented. Stop any stream into it first."""
        with self.change() as txn:
            table = txn.tables[name]
            folder_counts = Counter(map(_partition_of, table.folders))
            fragmented = [
                folder
                for folder in table.folders
                if folder_counts[_partition_of(folder)] > 1
            ]
            if fragmented:
                df = txn.read_folders(name, fragmented).hint(
                    "rebalance", *filter(None, [table.partition_by])
                )
                txn.replace_folders(name, df, fragmented)

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List existing data folders that are referenced only by versions older than the last `keep_versions`."""
        retained, superseded = set(), set()
        for age, version in enumerate(range(self.current().version, 0, -1)):
            tables = self.at(version).tables
            folders = {
                f"{self.root}/{name}/{folder}"
                for name, table in tables.items()
                for folder in table.folders
            }
            (retained if age < max(keep_versions, 1) else superseded).update(folders)
        return [
            folder
            for folder in sorted(superseded - retained)
            if SharedPath(self.spark, folder).exists()
        ]

    def discard_superseded(self, keep_versions: int = 2) -> list[str]:
        """Delete the superseded folders that this process wrote. Readers of those versions must have finished.

        Returns the remaining superseded folders, which are left to the warehouse's retention policy.
        """
        superseded = self.superseded_folders(keep_versions)
        owned_folders = _OWN_FOLDERS.intersection(superseded)
        for folder in owned_folders:
            SharedPath(self.spark, folder).remove()
            _OWN_FOLDERS.discard(folder)
        return [folder for folder in superseded if folder not in owned_folders]

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit. If the block raises, roll back by deleting the folders it wrote."""
        base = self.current()
        txn = Transaction(
            self.spark, self.root, base.version + 1, dict(base.tables), dict(base.notes)
        )
        try:
            yield txn
        except Exception:
            for folder in txn.written:
                folder.remove()
            raise
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        self._manifest(txn.version).create_text(
            json.dumps({"tables": tables, "notes": txn.notes}, indent=1)
        )
        self._seen = Snapshot(self.spark, self.root, txn.version, txn.tables, txn.notes)

    def _manifest(self, version: int) -> SharedPath:
        return self._versions / f"{version:010}.json"


Store = TableSet | Transaction


def create_scratch_tables(spark: SparkSession) -> TableSet:
    """Create an empty, temporary table set that lasts for the lifetime of the application."""
    return TableSet(spark, scratch_path(spark, "tables"))


def _partition_of(folder: str) -> str:
    """Return a folder's `<column>=<value>` path segment, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2]
