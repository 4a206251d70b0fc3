"""Layers: sets of tables with declared schemas, registered in the catalog for SQL access."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.filesystem import SharedPath
from starloom.scratch import temporary_pins
from starloom.session import run_concurrently
from starloom.sources.feeds import Columns, Tables, to_ddl
from starloom.sources.snapshots import Transaction, Snapshot, StoredTable, TableSet


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema in the session catalog if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{schema}` {_location_clause(spark, location)}"
    )


def describe_tables(spark: SparkSession, schema: str) -> dict[str, str]:
    """Return each table's catalog description, including type and location. Empty if the schema does not exist."""
    if not spark.catalog.databaseExists(schema):
        return {}
    tables = spark.sql(f"SHOW TABLE EXTENDED IN `{schema}` LIKE '*'").collect()
    return {
        table.tableName: table.information for table in tables if not table.isTemporary
    }


def scan_table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Read a layer's table or view through the catalog."""
    return spark.table(f"`{schema}`.`{name}`")


def publish_view(df: DataFrame, name: str) -> None:
    """Register a DataFrame as a session-scoped temporary view without materializing it."""
    df.createOrReplaceTempView(name)


class Layer:
    """A set of full-refresh tables, registered as external tables in one catalog schema.

    The stored snapshot is the source of truth, and `tables` gives a consistent view of it. A transaction that fails at
    any point leaves both the snapshot and the catalog unchanged. The catalog is not transactional, though: a SQL query
    planned while table locations are being updated may mix tables from two successive loads, each of them complete.

    `derived` maps additional table names to functions that build them from the declared tables. Once materialized,
    derived tables are refreshed by every transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        columns: Mapping[str, Columns],
        derived: Mapping[str, Callable[[Tables], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.columns = columns
        self.derived = derived or {}
        self.store = TableSet(spark, root)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Tables that were never loaded are empty."""
        return self._with_declared(self.store.current())

    def tables(self) -> Tables:
        """Return all tables from a single consistent snapshot."""
        return Tables(self.snapshot().read)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits to both the store and the catalog, or rolls both back on failure."""
        registered = self._registered()
        previous = self.snapshot()
        with ExitStack() as rollback:
            with self.store.change() as txn:
                original_derived = {
                    name: txn.tables[name]
                    for name in self.derived
                    if name in txn.tables
                }
                yield txn
                self._derive(
                    txn,
                    [
                        name
                        for name, table in original_derived.items()
                        if txn.tables[name] is table
                    ],
                )
                self._repoint(self._with_declared(txn), registered, previous, rollback)
            rollback.pop_all()

    def store_derived(self) -> None:
        """Materialize any derived tables that are not yet stored."""
        if missing := [
            name for name in self.derived if name not in self.snapshot().tables
        ]:
            with self.change() as txn:
                self._derive(txn, missing)

    def define_tables(self) -> None:
        """Drop the tables and recreate them empty. No data files are deleted, so earlier versions stay readable."""
        for name in self._registered():
            self.spark.sql(f"DROP TABLE {self._qualified(name)}")
        with self.change() as txn:
            txn.notes.clear()
            for name, columns in self.columns.items():
                txn.create(name, columns)
            for name in self.derived.keys() & txn.tables.keys():
                txn.create(name, txn.tables[name].columns)

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Select a table's declared columns from `df` by name and upcast them to the declared types."""
        return df.select(*self.columns[name]).to(
            StructType.fromDDL(to_ddl(self.columns[name]))
        )

    def full_refresh(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in one transaction. On failure, all of them are left unchanged."""
        with self.change() as txn:
            writes = [
                partial(txn.replace, name, self.conform(name, df))
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, *writes)

    def register(self) -> None:
        """Sync the catalog with the latest snapshot, creating the schema and tables if they are missing."""
        snapshot = self.snapshot()
        self._repoint(snapshot, self._registered(), snapshot, ExitStack())

    def _with_declared(self, snapshot: Snapshot) -> Snapshot:
        declared = {
            name: StoredTable(columns) for name, columns in self.columns.items()
        }
        return Snapshot(
            self.spark,
            snapshot.root,
            snapshot.version,
            declared | snapshot.tables,
            snapshot.notes,
        )

    def _derive(self, txn: Transaction, names: list[str]) -> None:
        sources = Tables(self._with_declared(txn).read)

        def refresh_table(name: str) -> None:
            with temporary_pins(self.spark):
                txn.replace(name, self.derived[name](sources))

        if names:
            run_concurrently(
                self.spark, *[partial(refresh_table, name) for name in names]
            )

    def _repoint(
        self,
        target: Snapshot,
        registered: list[str],
        previous: Snapshot,
        rollback: ExitStack,
    ) -> None:
        """Point the catalog tables at `target`, adding callbacks to `rollback` that restore `previous`."""
        create_schema(self.spark, self.schema, f"{target.root}/managed")
        for name in [
            *self.columns,
            *[name for name in self.derived if name in target.tables],
        ]:
            self._point(name, target, name in registered)
            if name in registered and name in previous.tables:
                rollback.callback(self._point, name, previous, True)
            else:
                rollback.callback(self.spark.sql, f"DROP TABLE {self._qualified(name)}")

    def _point(self, name: str, snapshot: Snapshot, exists: bool) -> None:
        table = self._qualified(name)
        location = _location_clause(self.spark, self._folder(snapshot, name))
        if exists:
            self.spark.sql(f"ALTER TABLE {table} SET {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {table} ({to_ddl(snapshot.tables[name].columns)}) USING parquet {location}"
            )

    def _registered(self) -> list[str]:
        """List this layer's tables that exist in the catalog.

        Raises `ValueError` if one is not external: a managed table was created elsewhere and owns its data files.
        """
        layer_tables = {*self.columns, *self.derived}
        tables = {
            name: info
            for name, info in describe_tables(self.spark, self.schema).items()
            if name in layer_tables
        }
        for name, description in tables.items():
            if "Type: EXTERNAL" not in description.splitlines():
                raise ValueError(
                    f"{self._qualified(name)} is not an external table, so it is left alone"
                )
        return list(tables)

    def _folder(self, snapshot: Snapshot, name: str) -> str:
        if folders := snapshot.tables[name].folders:
            (folder,) = folders
            return f"{snapshot.root}/{name}/{folder}"
        empty_dir = SharedPath(self.spark, f"{snapshot.root}/empty")
        empty_dir.make_folder()
        return str(empty_dir)

    def _qualified(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"


def _location_clause(spark: SparkSession, path: str) -> str:
    # Use an absolute path, because the catalog would resolve a relative one against its own directory.
    escaped = (
        SharedPath(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"
