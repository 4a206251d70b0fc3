"""End-to-end CLI tests, from loading a delivery to running a report."""

import re

import pytest

from starloom.cli import main
from starloom.cli.listings import STREAMS, discover_queries
from starloom.jobs.export import export_star, read_star
from starloom.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    PRODUCTS,
    SALES,
    SALES_DELTA,
    read_extracts,
)
from tests.golden import BRONZE, GOLD, LOADED_AT, SILVER, write_delivery
from tests.messy import write_extract
from tests.support import as_multiset, run_sql

LOADED_AT_ARGS = ["--loaded-at", LOADED_AT.isoformat()]


@pytest.fixture
def status_of(spark, tmp_path):
    """Run a command against the test warehouse and return its exit code."""
    return lambda *command: main(
        [*command, "--warehouse", str(tmp_path / "warehouse")], spark
    )


@pytest.fixture
def result_of(spark, status_of, tmp_path_factory):
    """Run a command, assert that it succeeds, and return its output as a DataFrame."""

    def run(*command):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        assert status_of(*command, "--output", output_path) == 0
        return spark.read.parquet(output_path)

    return run


def test_refresh_export_and_query(status_of, result_of, tmp_path, capsys):
    assert status_of("create-layers") == 0
    assert (
        status_of(
            "refresh", *LOADED_AT_ARGS, "--source", write_delivery(tmp_path / "source")
        )
        == 0
    )
    assert (
        status_of("refresh", *LOADED_AT_ARGS, "--source", str(tmp_path / "absent")) == 1
    )
    assert as_multiset(
        result_of("sql", "SELECT * FROM gold.fact_sales")
    ) == as_multiset(GOLD["fact_sales"])
    assert ("customer", "99", 1, False) in as_multiset(
        result_of("report", "orphan_key_audit")
    )

    totals_args = ["report", "business_totals"]
    assert status_of(*totals_args, "--star", "export") == 1
    assert status_of("export") == 0
    assert as_multiset(result_of(*totals_args)) == as_multiset(
        result_of(*totals_args, "--star", "export")
    )

    assert status_of("superseded") == 0 and capsys.readouterr().out == ""
    assert status_of("log") == 0 and "absent lacks" in capsys.readouterr().out
    assert (
        status_of("check", "--star", "export") == 1
        and "no_customer" in capsys.readouterr().out
    )


def test_load_each_layer_then_merge(status_of, result_of, tmp_path):
    assert status_of("load-bronze", "--source", str(tmp_path / "absent")) == 1
    assert (
        status_of("load-bronze", "--source", write_delivery(tmp_path / "source")) == 0
    )
    assert status_of("load-silver", *LOADED_AT_ARGS) == 0
    assert as_multiset(
        result_of("sql", f"FROM silver.{SALES} SELECT *")
    ) == as_multiset((*row, LOADED_AT) for row in SILVER[SALES])

    new_order = ("SO99", "P-1", 1, 20250601, 0, 0, 7, 1, 7)
    delta_dir = write_delivery(
        tmp_path / "delta", {CUSTOMERS: [], PRODUCTS: [], SALES: [new_order]}
    )
    assert status_of("merge", "--source", delta_dir) == 1
    assert status_of("seed", *LOADED_AT_ARGS) == 0
    assert (
        status_of(
            "merge", "--source", write_delivery(tmp_path / "incomplete", {SALES: []})
        )
        == 1
    )
    assert status_of("merge", "--source", delta_dir) == 0
    merge_log_df = (
        result_of("log")
        .filter("layer = 'incremental' AND table_name = 'all'")
        .select("status", "row_count")
    )
    assert as_multiset(merge_log_df) == as_multiset(
        [("failed", 0), ("failed", 0), ("loaded", 1)]
    )
    orders_args = ["report", "order_summary"]
    ((order_number, *_),) = as_multiset(
        result_of(*orders_args, "--star", "incremental")
    ) - as_multiset(result_of(*orders_args))
    assert order_number == "SO99"


def test_stream_resumes_after_compaction(status_of, result_of, tmp_path):
    status_of(
        "refresh", *LOADED_AT_ARGS, "--source", write_delivery(tmp_path / "source")
    )
    for batch in range(3):
        assert status_of("compact", "fact_sales") == 0
        write_extract(
            tmp_path / "inbox", SALES, BRONZE[SALES][batch::3], f"{batch}.parquet"
        )
        fact_df = result_of("stream", "fact_sales", "--inbox", str(tmp_path / "inbox"))
    assert as_multiset(fact_df) == as_multiset(GOLD["fact_sales"])


@pytest.mark.parametrize("name", STREAMS)
def test_each_stream_ingests_its_extract(result_of, messy_dir, tmp_path, name):
    extract_name = STREAMS[name].extract
    write_extract(
        tmp_path / "inbox", extract_name, run_sql(messy_dir, f"FROM {extract_name}")
    )
    assert not result_of("stream", name, "--inbox", str(tmp_path / "inbox")).isEmpty()


def test_list_and_run_builtin_queries(spark, messy_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert main(["run", "sales_repair_audit", "--extracts", messy_dir], spark) == 0
    assert "mismatch" in capsys.readouterr().out
