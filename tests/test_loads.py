"""Tests for full loads from source files to gold views, including failure handling."""

import os
from datetime import timedelta

import pytest
from starloom.jobs.deliveries import load_deliveries
from starloom.jobs.export import export_star, read_star
from starloom.jobs.quarantine import load_sales_with_quarantine
from starloom.jobs.warehouse import Warehouse
from starloom.plans.silver import cleanse
from starloom.plans.star import DerivedStar
from starloom.reports.customers import customer_report
from starloom.reports.products import product_report, top_products_per_country
from starloom.sources.feeds import (
    CATEGORIES,
    CSV_RECORDS,
    FEED_FILES,
    FEEDS,
    LOCATIONS,
    QUARANTINE,
    SALES,
    Tables,
    read_extracts,
)
from tests.golden import BRONZE, GOLD, LOADED_AT, SILVER, write_delivery
from tests.support import as_multiset, day, extract

LATER = LOADED_AT + timedelta(hours=6)
EMPTY_FEEDS = dict.fromkeys(FEEDS, [])
INVALID_DATE_ROW = ("SO14", "P-1", 1, 20230231, 0, 0, 1, 1, 1)
OVERFLOW_ROW = ("SO15", "P-1", 1, 0, 0, 0, 1, 2, 2**31 - 1)


def assert_layer_equals(warehouse, layer, expected_tables, audit_values=()):
    for name, rows in expected_tables.items():
        assert as_multiset(warehouse.scan(layer, name)) == as_multiset(
            (*row, *audit_values) for row in rows
        ), f"{layer}.{name}"


def assert_matches_golden(warehouse):
    assert_layer_equals(warehouse, "bronze", BRONZE)
    assert_layer_equals(warehouse, "silver", SILVER, [LOADED_AT])
    assert_layer_equals(warehouse, "gold", GOLD)


@pytest.fixture
def source(tmp_path):
    return write_delivery(tmp_path / "source")


def test_silver_and_gold_plans_match_golden_data(spark):
    silver = cleanse(
        Tables(lambda feed: extract(spark, feed, BRONZE[feed])), LOADED_AT.date()
    )
    assert {feed: as_multiset(silver[feed]) for feed in FEEDS} == {
        feed: as_multiset(rows) for feed, rows in SILVER.items()
    }
    star = DerivedStar(silver)
    assert {name: as_multiset(getattr(star, name)) for name in GOLD} == {
        name: as_multiset(rows) for name, rows in GOLD.items()
    }


def test_create_layers_does_not_drop_managed_table(spark, tmp_path):
    spark.sql("CREATE SCHEMA owned_bronze")
    spark.range(3).write.saveAsTable(f"owned_bronze.{SALES}")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path), schema_prefix="owned_").create_layers()
    assert spark.table(f"owned_bronze.{SALES}").count() == 3


# Deliberately malformed records: two unclosed quotes, and a number with a trailing carriage return.
@pytest.mark.parametrize(
    ("feed", "damaged"),
    [(LOCATIONS, ['C-1,"DE', 'C-2,"US']), (SALES, ["SO,P,1,0,0,0,1,1,1\r"])],
)
def test_malformed_records_fail_delivery_even_if_file_would_parse(
    spark, warehouse, feed, damaged
):
    def make_delivery(delivery_date, feed_name, csv_lines):
        headers = [
            (day(delivery_date), file, 1, "header") for file in FEED_FILES.values()
        ]
        return headers + [
            (day(delivery_date), FEED_FILES[feed_name], n * 10**12, line)
            for n, line in enumerate(csv_lines)
        ]

    records = make_delivery("2025-01-01", LOCATIONS, ["C-1,DE"] * 9) + make_delivery(
        "2025-01-02", feed, damaged
    )
    outcomes_df = load_deliveries(
        warehouse, extract(spark, CSV_RECORDS, records), records_per_part=4
    )
    location_outcomes_df = outcomes_df.filter(
        outcomes_df.table_name == LOCATIONS
    ).select("status", "serving_date", "row_count")
    assert as_multiset(location_outcomes_df) == as_multiset(
        [("loaded", day("2025-01-01"), 9), ("failed", day("2025-01-01"), 9)]
    )


def test_load_with_quarantine_accounts_for_all_rows_and_overwrites_both_tables(
    spark, store
):
    for _ in range(2):
        load_sales_with_quarantine(
            extract(spark, SALES, [*BRONZE[SALES], INVALID_DATE_ROW, OVERFLOW_ROW]),
            store,
            LOADED_AT,
        )
    assert as_multiset(store.read(SALES)) == as_multiset(
        (*row, LOADED_AT) for row in SILVER[SALES]
    )
    assert as_multiset(store.read(QUARANTINE)) == as_multiset(
        [(*INVALID_DATE_ROW, "order_date"), (*OVERFLOW_ROW, "overflow")]
    )
