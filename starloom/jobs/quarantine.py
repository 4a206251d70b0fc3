"""Load sales into silver, quarantining invalid lines instead of failing the whole load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starloom.operators.rows import with_load_timestamp
from starloom.plans.silver import validate_sales
from starloom.sources.feeds import LOAD_TIMESTAMP_COLUMN, QUARANTINE, SALES
from starloom.sources.snapshots import TableSet


def load_sales_with_quarantine(
    raw_df: DataFrame, target: TableSet, loaded_at: datetime
) -> None:
    """Atomically overwrite the cleansed sales table and the quarantine table of invalid lines in `target`."""
    valid_df, rejected_df = validate_sales(raw_df)
    target.replace(
        {
            SALES: with_load_timestamp(valid_df, loaded_at, LOAD_TIMESTAMP_COLUMN),
            QUARANTINE: rejected_df,
        }
    )
