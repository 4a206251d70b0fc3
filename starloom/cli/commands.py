"""CLI command handlers. Docstrings are used as help text, and return values, if any, as exit codes."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from starloom.cli.listings import REPORTS, STREAMS, Inputs, discover_queries
from starloom.incremental.revisions import compact_tables
from starloom.incremental.star import IncrementalStar
from starloom.jobs import loads
from starloom.jobs.erasure import erase_inactive
from starloom.jobs.export import export_star, read_star
from starloom.jobs.merges import merge_delivery
from starloom.jobs.warehouse import Warehouse
from starloom.plans.star import DerivedStar, Star
from starloom.quality.checks import warehouse_checks
from starloom.scratch import pin
from starloom.sources.feeds import Tables, stream_files

STAR_KINDS = ("derived", "export", "incremental")

_MAX_DISPLAY_ROWS = 50


def create_layers(spark: SparkSession, args: Namespace) -> None:
    """Create empty bronze, silver and gold layers, dropping existing tables."""
    _get_warehouse(spark, args).create_layers()


def load_bronze(spark: SparkSession, args: Namespace) -> int:
    """Overwrite bronze with the six source files of a delivery."""
    return (
        0
        if loads.load_bronze(_get_warehouse(spark, args), args.source).succeeded
        else 1
    )


def load_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from bronze."""
    options = loads.LoadOptions(forgiving=args.forgiving)
    loads.load_silver(_get_warehouse(spark, args), args.loaded_at, options)


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Load bronze and silver and publish the gold views. Rerun with the same --loaded-at to resume."""
    reports = loads.refresh_warehouse(
        spark,
        args.source,
        args.warehouse,
        args.loaded_at,
        loads.LoadOptions(forgiving=args.forgiving),
        schema_prefix=args.schema_prefix,
    )
    return 0 if all(report.succeeded for report in reports) else 1


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema built from the current silver layer."""
    warehouse = _get_warehouse(spark, args)
    export_star(warehouse.silver.tables(), warehouse.export)


def seed(spark: SparkSession, args: Namespace) -> None:
    """Reinitialize the incremental star schema with a full load from bronze."""
    warehouse = _get_warehouse(spark, args)
    IncrementalStar(warehouse.incremental).load(
        warehouse.bronze.tables(), args.loaded_at.date()
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of new and changed CRM rows into the incremental star schema."""
    merge_delivery(_get_warehouse(spark, args), args.source, args.delivery)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming load on files arriving in a directory, resuming from the last checkpoint."""
    warehouse = _get_warehouse(spark, args)
    spec = STREAMS[args.name]
    _, star = _read_silver_and_star(warehouse, args.star)
    target = warehouse.stream_tables(args.name)
    spec.start(
        stream_files(spark, args.inbox, spec.extract), star, target, args.interval
    ).awaitTermination()
    _write_or_show(spec.read(target), args)


def check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on silver and the star schema. Exit with 1 if any check fails."""
    results = pin(
        warehouse_checks(
            *_read_silver_and_star(_get_warehouse(spark, args), args.star)
        ),
        "checks",
    )
    _write_or_show(results.orderBy("passed", "table_name", "check_name"), args)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def log(spark: SparkSession, args: Namespace) -> None:
    """Show the row count, duration and status of each load, newest first."""
    entries = _get_warehouse(spark, args).log.read()
    _write_or_show(entries.orderBy(entries.started_utc.desc(), "table_name"), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Drop superseded rows and compact small files in the incremental star schema or a stopped stream's tables."""
    warehouse = _get_warehouse(spark, args)
    store = (
        warehouse.incremental
        if args.name == "incremental"
        else warehouse.stream_tables(args.name)
    )
    compact_tables(store)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List data directories that recent versions no longer reference. Nothing is deleted."""
    warehouse = _get_warehouse(spark, args)
    stores = [
        warehouse.bronze.store,
        warehouse.silver.store,
        warehouse.export,
        warehouse.incremental,
    ]
    for store in [*stores, *map(warehouse.stream_tables, STREAMS)]:
        for folder in store.superseded_folders(args.keep_versions):
            print(folder)


def erase(spark: SparkSession, args: Namespace) -> int:
    """Erase long-inactive customers. List earlier load directories that still contain them; exit with 1 if any do."""
    options = loads.LoadOptions(forgiving=args.forgiving)
    remaining_folders = erase_inactive(
        _get_warehouse(spark, args), args.cutoff, args.loaded_at, options
    )
    for folder in remaining_folders:
        print(folder)
    return 1 if remaining_folders else 0


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the bronze, silver and gold schemas."""
    warehouse = _get_warehouse(spark, args)
    warehouse.attach()
    warehouse.publish_gold_views()
    _write_or_show(spark.sql(args.statement), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model on the stored layers."""
    warehouse = _get_warehouse(spark, args)
    inputs = Inputs(
        warehouse.bronze.tables(),
        *_read_silver_and_star(warehouse, args.star),
        args.today,
    )
    _write_or_show(REPORTS[args.name](inputs), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of Parquet extracts."""
    _write_or_show(discover_queries()[args.name](spark, args.extracts), args)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema_prefix)


def _read_silver_and_star(warehouse: Warehouse, star_kind: str) -> tuple[Tables, Star]:
    if star_kind == "incremental":
        incremental = IncrementalStar(warehouse.incremental)
        return incremental.silver(), incremental.read()
    silver = warehouse.silver.tables()
    return silver, (
        read_star(warehouse.export) if star_kind == "export" else DerivedStar(silver)
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
