"""Streaming loads match their batch definitions regardless of micro-batch boundaries, arrival order and crashes."""

import random
from collections.abc import Callable
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from starloom.filesystem import SharedPath
from starloom.incremental.products import ProductHistory
from starloom.jobs.records import count_records
from starloom.plans.extracts import build_star_schema
from starloom.sources import feeds
from starloom.sources.snapshots import TableSet
from starloom.streaming import loads
from tests.messy import write_extract
from tests.support import assert_matches_sql, run_sql


@dataclass
class StreamingCase:
    """The extracts to stream, a function to start the job given a star schema, and a reader per reference query."""

    extracts: list[str]
    start: Callable
    results: dict[str, Callable]


CASES = {
    "bronze records": StreamingCase(
        [feeds.CSV_RECORDS],
        lambda stream, target, star: loads.stream_bronze_records(stream, target),
        {"record_counts": lambda target: count_records(target.current())},
    ),
    "silver sales": StreamingCase(
        [feeds.SALES, feeds.SALES_DELTA],
        lambda stream, target, star: loads.stream_silver_sales(stream, target),
        {
            "all_accepted_sales": lambda target: target.read(feeds.SALES),
            "quarantined_sales": lambda target: target.read(feeds.QUARANTINE),
        },
    ),
    "latest customers": StreamingCase(
        [feeds.CUSTOMERS, feeds.CUSTOMER_DELTA],
        lambda stream, target, star: loads.stream_latest_customers(stream, target),
        {"latest_customers": loads.read_latest_customers},
    ),
    "product versions": StreamingCase(
        [feeds.PRODUCTS],
        lambda stream, target, star: loads.stream_product_versions(stream, target),
        {"silver_products": lambda target: ProductHistory(target).read()},
    ),
    "fact": StreamingCase(
        [feeds.SALES],
        lambda stream, target, star: loads.stream_fact_sales(stream, star, target),
        {"fact_sales": lambda target: target.read("fact_sales")},
    ),
    "daily revenue": StreamingCase(
        [feeds.SALES],
        lambda stream, target, star: loads.stream_daily_revenue(stream, star, target),
        {"daily_revenue": loads.read_daily_revenue},
    ),
}


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_stream_matches_batch_with_out_of_order_rows_and_crashes_around_commit(
    spark, messy_dir, sample_dir, tmp_path, monkeypatch, case
):
    name = case.extracts[0]
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "tables")
    rows = [
        row
        for extract in case.extracts
        for row in run_sql(messy_dir, f"FROM {extract}")
    ]
    random.Random(0).shuffle(rows)

    def write_batches(*batch_ids):
        for batch_id in batch_ids:
            write_extract(input_dir, name, rows[batch_id::4], f"{batch_id}.parquet")

    def run_stream(dimensions_dir):
        reader = spark.readStream.schema(
            feeds.to_ddl(feeds.EXTRACT_COLUMNS[name])
        ).option("maxFilesPerTrigger", 1)
        query = case.start(
            reader.parquet(str(input_dir)),
            TableSet(spark, root),
            build_star_schema(spark, dimensions_dir),
        )
        query.awaitTermination()

    write_batches(0)
    run_stream(messy_dir)
    # Restarted queries receive different dimensions, which they must ignore in favour of the stored ones.
    for batch_id, crash_after_commit in [(1, False), (2, True)]:

        def simulate_crash(
            path,
            text,
            commit=SharedPath.create_text,
            crash_after_commit=crash_after_commit,
        ):
            if crash_after_commit:
                commit(path, text)
            raise SystemError("the machine died")

        write_batches(batch_id)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the machine died"
        ):
            patch.setattr(SharedPath, "create_text", simulate_crash)
            run_stream(sample_dir)
    write_batches(3)
    run_stream(sample_dir)

    for query_name, read_result in case.results.items():
        assert_matches_sql(
            read_result(TableSet(spark, root)), messy_dir, f"FROM ${query_name}"
        )
