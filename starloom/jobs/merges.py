"""Merge a delivery of new and changed CRM rows into the warehouse's incremental star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starloom.filesystem import SharedPath
from starloom.incremental.star import IncrementalStar
from starloom.jobs.load_log import LoadReport, TableLoad, timed
from starloom.jobs.loads import require_files
from starloom.jobs.warehouse import Warehouse
from starloom.scratch import pin
from starloom.session import run_concurrently
from starloom.sources.csv_files import read_typed_csv
from starloom.sources.feeds import (
    BRONZE_COLUMNS,
    CRM_FEEDS,
    ERP_FEEDS,
    FEED_FILES,
    Tables,
)


def merge_delivery(
    warehouse: Warehouse, source_dir: str, delivery_id: str | None = None
) -> LoadReport:
    """Merge the three CRM files and any ERP files in `source_dir`, and log each file's row count.

    Already processed files, identified by `delivery_id` or otherwise by their content, are logged as skipped.
    Any error leaves the star schema unchanged and is raised as a `LoadError`.
    """
    spark = warehouse.spark

    def read_feed(table: TableLoad) -> DataFrame:
        feed = table.table_name
        with timed(table):
            df = pin(
                read_typed_csv(
                    spark, f"{source_dir}/{FEED_FILES[feed]}", BRONZE_COLUMNS[feed]
                ),
                feed,
            )
            table.row_count = df.count()
        return df

    erp_feeds = [
        feed
        for feed in ERP_FEEDS
        if SharedPath(spark, f"{source_dir}/{FEED_FILES[feed]}").exists()
    ]
    feeds = [*CRM_FEEDS, *erp_feeds]
    with warehouse.log.record("incremental", feeds) as report:
        require_files(spark, source_dir, [FEED_FILES[feed] for feed in CRM_FEEDS])
        delta = dict(
            zip(
                feeds,
                run_concurrently(
                    spark, *[partial(read_feed, table) for table in report.tables]
                ),
            )
        )
        report.skipped = IncrementalStar(warehouse.incremental).merge(
            Tables(delta.get), delivery_id, erp_feeds
        )
    return report
