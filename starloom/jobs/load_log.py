"""Load reports and the audit table that stores them."""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import SharedPath
from starloom.session import create_local_dataframe

logger = logging.getLogger(__name__)

ALL_TABLES = "all"

_LOG_ENTRY_SCHEMA = (
    "started_utc timestamp_ntz, layer string, table_name string, row_count bigint, elapsed_seconds double, "
    "status string, error_message string"
)


@dataclass
class TableLoad:
    """Row count and elapsed time for one table load."""

    layer: str
    table_name: str
    row_count: int = 0
    elapsed_seconds: float = 0.0


@dataclass
class LoadReport:
    """The result of one attempt to load a layer. `skipped` lists the tables whose data was already loaded."""

    layer: str
    tables: list[TableLoad]
    elapsed_seconds: float = 0.0
    error_message: str | None = None
    skipped: list[str] = field(default_factory=list)
    load_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_utc: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @property
    def succeeded(self) -> bool:
        return self.error_message is None

    @property
    def status(self) -> str:
        return "loaded" if self.succeeded else "failed"

    def entries(self) -> list[TableLoad]:
        """Return one entry per table plus a layer total. A failed load is rolled back, so it reports zero rows."""
        tables = [
            table if self.succeeded else replace(table, row_count=0)
            for table in self.tables
        ]
        row_count = sum(table.row_count for table in tables)
        return [
            *tables,
            TableLoad(self.layer, ALL_TABLES, row_count, self.elapsed_seconds),
        ]


class LoadError(Exception):
    """Raised when a load fails. The layer is left unchanged."""

    def __init__(self, report: LoadReport):
        super().__init__(f"The {report.layer} load failed: {report.error_message}")
        self.report = report


class LoadLog:
    """An append-only Parquet table of load reports, partitioned by `load_id` so that jobs can write concurrently."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @contextmanager
    def record(self, layer: str, table_names: Iterable[str]) -> Iterator[LoadReport]:
        """Time a block that populates a report, then append it. Errors are recorded and re-raised as `LoadError`."""
        report = LoadReport(layer, [TableLoad(layer, name) for name in table_names])
        try:
            with timed(report):
                yield report
        except Exception as error:
            report.error_message = _summarize_error(error)
            logger.error("The %s load failed: %s", layer, report.error_message)
            self.append(report)
            raise LoadError(report) from error
        log_progress(report.entries()[-1])
        self.append(report)

    def append(self, report: LoadReport) -> None:
        """Append the entries of one load to the audit table."""
        statuses = dict.fromkeys(report.skipped, "skipped")
        rows = [
            (
                report.started_utc,
                *astuple(entry),
                statuses.get(entry.table_name, report.status),
                report.error_message,
            )
            for entry in report.entries()
        ]
        create_local_dataframe(self._spark, rows, _LOG_ENTRY_SCHEMA).coalesce(
            1
        ).write.parquet(f"{self._path}/load_id={report.load_id}")

    def read(self) -> DataFrame:
        """Return all log entries with their `load_id`."""
        schema = f"{_LOG_ENTRY_SCHEMA}, load_id string"
        if not SharedPath(self._spark, self._path).exists():
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._path)


def log_progress(table: TableLoad) -> None:
    """Log the row count and elapsed time of a completed table or layer load."""
    logger.info(
        "%s.%s: %d rows in %.2f s",
        table.layer,
        table.table_name,
        table.row_count,
        table.elapsed_seconds,
    )


@contextmanager
def timed(entry: TableLoad | LoadReport) -> Iterator[None]:
    """Record the block's duration in `entry.elapsed_seconds`, even if it raises."""
    start_time = time.perf_counter()
    try:
        yield
    finally:
        entry.elapsed_seconds = time.perf_counter() - start_time


def _summarize_error(error: Exception) -> str:
    """Return a one-line error summary without the stack trace that Spark includes in its messages."""
    message = str(error).strip()
    if user_error_match := re.search(
        r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE", message, re.DOTALL
    ):
        return " ".join(user_error_match[1].splitlines())
    return " ".join(message.splitlines()[:2]) or type(error).__name__
