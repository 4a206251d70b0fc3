"""An audit of row-level changes between consecutive full deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.jobs.records import feed_for_file, parse_valid_records
from starloom.operators.rows import drop_null_keys, union_all
from starloom.scratch import pin
from starloom.sources.feeds import BRONZE_COLUMNS

_FILE_KEY_COLUMNS = ["delivery_date", "table_name"]


def delivery_changes(records: DataFrame) -> DataFrame:
    """Count the valid rows added and removed in each archived file, relative to the feed's previous delivery.

    A full reload silently accepts a truncated or redelivered file. Truncation shows up here as many removed
    rows, and redelivery as no change at all. Rows are compared by their typed values, including duplicates, so
    neither quoting nor row order counts as a change.
    """
    feed_window = Window.partitionBy("table_name").orderBy("delivery_date")
    files = records.select(
        "delivery_date", feed_for_file(F.col("file_name")).alias("table_name")
    ).distinct()
    files = drop_null_keys(files, ["table_name"]).withColumns(
        {
            "previous_date": F.lag("delivery_date").over(feed_window),
            "next_date": F.lead("delivery_date").over(feed_window),
        }
    )
    files = pin(files, "delivered-files")

    def parse_feed_rows(feed: str) -> DataFrame:
        values = F.array(*[F.col(name).cast("string") for name in BRONZE_COLUMNS[feed]])
        return (
            parse_valid_records(records, feed)
            .select("delivery_date", F.lit(feed), values)
            .toDF(*_FILE_KEY_COLUMNS, "values")
        )

    # Emit each row once for its own delivery and once for the next, so one aggregation compares all deliveries.
    stack_expr = (
        "stack(2, delivery_date, 1, 0, next_date, 0, 1) AS (delivery_date, now, before)"
    )
    count_delta = F.col("now") - F.col("before")
    aggregates = {
        "row_count": F.sum("now"),
        "added_rows": F.sum(F.greatest(count_delta, F.lit(0))),
        "removed_rows": F.sum(F.greatest(-count_delta, F.lit(0))),
    }
    changes = (
        union_all([parse_feed_rows(feed) for feed in BRONZE_COLUMNS])
        .join(files, _FILE_KEY_COLUMNS)
        .selectExpr("table_name", "values", stack_expr)
        .filter(F.isnotnull("delivery_date"))
        .groupBy(*_FILE_KEY_COLUMNS, "values")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return (
        files.drop("next_date")
        .join(changes, _FILE_KEY_COLUMNS, "left")
        .fillna(0, list(aggregates))
    )
