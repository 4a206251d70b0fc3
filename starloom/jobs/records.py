"""Load archived CSV records with row-level validation, so that a malformed record doesn't fail the whole load.

The archive has one row per record: `delivery_date`, `file_name`, `record_no` (1 is the header) and `record_text`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import lookup_value
from starloom.functions.csv_fields import get_record_error, split_fields
from starloom.operators.rows import union_all
from starloom.sources.feeds import BRONZE_COLUMNS, FEED_FILES, FEEDS, QUARANTINE
from starloom.sources.snapshots import Snapshot

HEADER_RECORD = 1
RECORD_ID_COLUMNS = ("delivery_date", "file_name", "record_no")


def feed_for_file(file_name: Column) -> Column:
    """Map a file name to its feed, or to null if the file is unknown."""
    return lookup_value(file_name, {name: feed for feed, name in FEED_FILES.items()})


def parse_valid_records(records_df: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's valid records into its declared schema, keeping the columns that identify each source record."""
    text = F.col("record_text")
    columns = BRONZE_COLUMNS[feed]
    typed_columns = [
        F.col("fields")[index].cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(columns.items())
    ]
    return (
        records_df.filter(
            _is_data_record(feed) & get_record_error(text, columns).isNull()
        )
        .withColumn("fields", split_fields(text))
        .select(*RECORD_ID_COLUMNS, *typed_columns)
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records that would fail a bronze load, with each error's `reason` and `column_name`."""
    text = F.col("record_text")
    errors = [
        F.when(_is_data_record(feed), get_record_error(text, columns))
        for feed, columns in BRONZE_COLUMNS.items()
    ]
    return records_df.select(
        *RECORD_ID_COLUMNS, F.inline(F.array_compact(F.array(*errors))), text
    )


def route_records(records_df: DataFrame) -> dict[str, DataFrame]:
    """Return the typed rows keyed by feed, with the rejected records under `QUARANTINE`."""
    return {feed: parse_valid_records(records_df, feed) for feed in FEEDS} | {
        QUARANTINE: get_rejected_records(records_df)
    }


def union_typed_rows(snapshot: Snapshot) -> DataFrame:
    """Union all six typed tables, with each row's values as an array of strings."""
    return union_all(
        [
            snapshot.read(feed).select(
                *RECORD_ID_COLUMNS,
                F.array(*[F.col(name).cast("string") for name in columns]).alias(
                    "field_values"
                ),
            )
            for feed, columns in BRONZE_COLUMNS.items()
        ]
    )


def count_records(snapshot: Snapshot) -> DataFrame:
    """Count loaded and rejected records per delivery and feed."""
    outcomes_df = union_all(
        [
            snapshot.read(name).select(
                "delivery_date",
                "file_name",
                F.lit(name == QUARANTINE).alias("rejected"),
            )
            for name in (*FEEDS, QUARANTINE)
        ]
    )
    is_rejected = F.col("rejected")
    return outcomes_df.groupBy(
        "delivery_date", feed_for_file(F.col("file_name")).alias("table_name")
    ).agg(
        F.count_if(~is_rejected).alias("loaded_rows"),
        F.count_if(is_rejected).alias("rejected_rows"),
    )


def _is_data_record(feed: str) -> Column:
    return (F.col("file_name") == FEED_FILES[feed]) & (
        F.col("record_no") != HEADER_RECORD
    )
