"""Replay an archive of file deliveries into bronze, for example to rebuild a warehouse."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import lookup_value
from starloom.jobs.loads import load_bronze
from starloom.jobs.records import HEADER_RECORD, feed_for_file
from starloom.jobs.warehouse import Warehouse
from starloom.scratch import scratch_path
from starloom.session import create_local_dataframe
from starloom.sources.feeds import BRONZE_COLUMNS, FEEDS

RECORDS_PER_PART = 1_000_000

_LANDING_PATHS = {feed: f"table_name={feed}" for feed in FEEDS}
_OUTCOME_SCHEMA = "delivery_date date, table_name string, status string, serving_date date, row_count bigint, error_message string"


def load_deliveries(
    warehouse: Warehouse,
    records_df: DataFrame,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Load deliveries in date order. A corrupt or incomplete delivery is skipped, leaving the previous one in place.

    Returns each bronze table's row count and source delivery after each attempt. The archive's record counts serve
    as control totals, because two unclosed quotes in a file would parse as one valid multiline record.
    """
    landing_dir = scratch_path(warehouse.spark, "deliveries")
    control_totals = _control_totals(records_df)
    max_row_counts = {
        feed: max(
            (counts.get(feed, 0) for counts in control_totals.values()), default=0
        )
        for feed in FEEDS
    }
    stage_deliveries(
        records_df,
        landing_dir,
        {
            feed: 1 + row_count // records_per_part
            for feed, row_count in max_row_counts.items()
        },
    )
    warehouse.bronze.register()

    outcomes, serving_date = [], None
    for delivery_date, expected_rows in sorted(control_totals.items()):
        delivery_dir = f"{landing_dir}/delivery_date={delivery_date}"
        report = load_bronze(
            warehouse, delivery_dir, files=_LANDING_PATHS, expected_rows=expected_rows
        )
        if report.succeeded:
            serving_date = delivery_date
        outcomes += [
            (
                delivery_date,
                table.table_name,
                report.status,
                serving_date,
                table.row_count,
                report.error_message,
            )
            for table in warehouse.row_counts("bronze").collect()
        ]
    return create_local_dataframe(warehouse.spark, outcomes, _OUTCOME_SCHEMA)


def stage_deliveries(
    records_df: DataFrame, landing_dir: str, parts_per_feed: Mapping[str, int]
) -> None:
    """Write each delivered file to the directory `<landing_dir>/delivery_date=<date>/table_name=<feed>`.

    Large files are split into parts to spread the write across tasks. Each part is a CSV file with its own header.
    Records are hash-partitioned, which keeps the parts balanced regardless of gaps in the record numbers.
    """
    partition_columns = ["delivery_date", "table_name", "part"]
    parts_df = (
        records_df.withColumn("table_name", feed_for_file(F.col("file_name")))
        .filter(F.isnotnull("table_name"))
        .withColumn(
            "part",
            F.pmod(
                F.xxhash64("record_no"),
                lookup_value(F.col("table_name"), parts_per_feed),
            ),
        )
    )
    header = lookup_value(
        F.col("table_name"),
        {feed: ",".join(columns) for feed, columns in BRONZE_COLUMNS.items()},
    )
    headers_df = (
        parts_df.select(*partition_columns).distinct().withColumn("record_text", header)
    )
    (
        parts_df.filter(F.col("record_no") != HEADER_RECORD)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("record_no"))
        .select(*partition_columns, "record_text")
        .write.partitionBy(*partition_columns)
        # Use CRLF: with LF alone, a record's trailing carriage return would be read as part of the line ending.
        .text(landing_dir, lineSep="\r\n")
    )


def _control_totals(records_df: DataFrame) -> dict[date, dict[str, int]]:
    """Count data records per date and feed. Collects at most seven rows per date, including one for unknown files."""
    is_data = F.col("record_no") != HEADER_RECORD
    counts_df = records_df.groupBy(
        "delivery_date", feed_for_file(F.col("file_name"))
    ).agg(F.count_if(is_data))
    totals = defaultdict(dict)
    for delivery_date, feed, count in counts_df.collect():
        totals[delivery_date][feed] = count
    return totals
