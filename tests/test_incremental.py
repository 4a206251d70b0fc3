"""Tests that incremental merges are atomic, idempotent, and rewrite only the affected data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starloom.clock import TODAY
from starloom.incremental.customers import CustomerTable
from starloom.incremental.keys import KeyedSales, customer_keys
from starloom.incremental.products import ProductHistory
from starloom.incremental.revisions import compact_tables
from starloom.incremental.sales import SalesTable
from starloom.incremental.star import IncrementalStar
from starloom.jobs.merges import merge_delivery
from starloom.plans.silver import silver_sales
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    QUARANTINE,
    SALES,
    Tables,
)
from starloom.sources.snapshots import Transaction, TableSet
from tests.golden import write_delivery
from tests.support import as_multiset, day, extract


def customers(spark, *records):
    return extract(
        spark,
        CUSTOMERS,
        [
            (id_, "C", name, "Lee", "S", "F", create_date and day(create_date))
            for id_, name, create_date in records
        ],
    )


def make_product_versions(spark, *records):
    return extract(
        spark,
        PRODUCTS,
        [
            (id_, f"AA-BB-{key}", "n", 1, "M", day(start_date), None)
            for id_, key, start_date in records
        ],
    )


def lines(spark, *records):
    rows = [
        (order_number, "P", customer_id, order_date, 0, 0, price, 1, price)
        for order_number, customer_id, order_date, price in records
    ]
    return extract(spark, SALES, rows)


def test_customer_merge_upserts_and_is_idempotent(spark, store):
    table = CustomerTable(store)
    table.load(
        customers(
            spark,
            (1, "A", "2024-01-02"),
            (2, "B", "2024-01-02"),
            (3, "C", None),
            (4, "D", "2024-01-02"),
        )
    )
    delta_df = customers(
        spark,
        (1, "same day", "2024-01-02"),
        (2, "stale", "2024-01-01"),
        (3, "dated", "2025-01-01"),
        (5, "E", None),
    )
    table.merge(delta_df)
    expected = {
        1: ("same day", "updated"),
        2: ("B", "unchanged"),
        3: ("C", "unchanged"),
        4: ("D", "unchanged"),
    }
    expected[5] = ("E", "inserted")
    assert {
        row.cst_id: (row.cst_firstname, row.merge_action)
        for row in table.read().collect()
    } == expected

    before = as_multiset(table.read().drop("merge_action"))
    table.merge(delta_df)
    assert as_multiset(table.read()) == as_multiset(
        (*row, "unchanged") for row in before
    )


def stored_rows(store):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(store.root).rglob("*.parquet")
    )


def test_merge_write_volume_is_independent_of_table_size(spark, tmp_path):
    def make_feeds(row_count, record_date):
        tables = {
            CUSTOMERS: customers(
                spark, *[(n, record_date, record_date) for n in range(row_count)]
            ),
            PRODUCTS: make_product_versions(
                spark, *[(n, f"P{n}", record_date) for n in range(row_count)]
            ),
        }
        return Tables(
            lambda feed: tables[feed] if feed in tables else extract(spark, feed, [])
        )

    rows_written = []
    for size in (100, 5_000):
        store = TableSet(spark, str(tmp_path / str(size)))
        IncrementalStar(store).load(make_feeds(size, "2024-01-01"), TODAY)
        count_before = stored_rows(store)
        IncrementalStar(store).merge(make_feeds(50, "2024-02-01"))
        rows_written.append(stored_rows(store) - count_before)
    # Eight writes: two tables and two dimensions, each with a list of replaced keys.
    assert rows_written == [8 * 50] * 2


def test_product_with_no_remaining_versions_is_removed(spark, store):
    table = ProductHistory(store)
    table.load(make_product_versions(spark, (1, "X", "2024-01-01")))
    table.merge(make_product_versions(spark, (1, "Y", "2024-01-01")))
    assert as_multiset(table.read().select("prd_id", "prd_key")) == as_multiset(
        [(1, "Y")]
    )


def test_product_merge_recomputes_validity_ranges(spark, store):
    table = ProductHistory(store)
    initial_versions = [
        (1, "X", "2024-01-01"),
        (2, "X", "2024-03-01"),
        (3, "Y", "2024-01-01"),
        (4, "Y", "2024-02-01"),
    ]
    table.load(make_product_versions(spark, *initial_versions))
    backdated_row = (5, "X", "2024-02-01")
    rekeyed_row = (4, "Z", "2024-02-01")
    null_id_row = (None, "Z", "2024-05-01")
    expected = [
        (1, "X", day("2024-01-31")),
        (5, "X", day("2024-02-29")),
        (2, "X", None),
        (3, "Y", None),
        (4, "Z", day("2024-04-30")),
        (None, "Z", None),
    ]
    for delta in (
        [backdated_row, rekeyed_row, null_id_row],
        [null_id_row, rekeyed_row, backdated_row],
        [],
    ):
        table.merge(make_product_versions(spark, *delta))
        assert as_multiset(
            table.read().select("prd_id", "prd_key", "prd_end_dt")
        ) == as_multiset(expected)


@pytest.fixture
def sales_table(spark, store):
    table = SalesTable(store)
    table.load(
        lines(
            spark,
            ("A", 1, 20240105, 1),
            ("B", 1, 20240205, 2),
            ("B", 1, 0, 4),
            (None, 1, 20240105, 8),
        ),
        True,
    )
    return table


def test_sales_merge_replaces_orders_and_is_idempotent(spark, sales_table):
    january_files = {
        file for file in sales_table.lines().inputFiles() if "2024-01-01" in file
    }
    redated_row = ("B", 1, 20240305, 16)
    null_order_row = (None, 1, 20240305, 32)
    invalid_date_row = ("A", 1, 20240230, 64)
    expected_summary = [
        (day("2024-01-01"), "P", 2, 9, 2),
        (day("2024-03-01"), "P", 3, 64, 3),
    ]
    for _ in range(2):
        sales_table.merge(
            lines(spark, redated_row, redated_row, null_order_row, invalid_date_row)
        )
        assert sorted(row.sls_sales for row in sales_table.lines().collect()) == [
            1,
            8,
            16,
            16,
            32,
        ]
        assert as_multiset(sales_table.summary()) == as_multiset(expected_summary)
        assert as_multiset(
            sales_table.rejected().select("sls_sales", "reason")
        ) == as_multiset([(64, "order_date")])
    assert january_files and january_files < set(sales_table.lines().inputFiles())


def test_delivery_with_new_id_can_restore_earlier_state(spark, sales_table):
    was_merged = [
        sales_table.merge(lines(spark, ("A", 1, 20240105, price)), delivery_id)
        for delivery_id, price in [("mon", 10), ("tue", 20), ("wed", 10), ("tue", 20)]
    ]
    assert was_merged == [True, True, True, False]
    assert sales_table.lines().filter("sls_ord_num = 'A'").first().sls_sales == 10


def test_skipped_extracts_are_logged(spark, warehouse, tmp_path):
    IncrementalStar(warehouse.incremental).load(
        Tables(lambda feed: extract(spark, feed, [])), TODAY
    )
    source_dir = write_delivery(tmp_path / "changes")
    _, second_run = [merge_delivery(warehouse, source_dir) for _ in range(2)]
    skipped_df = (
        warehouse.log.read()
        .filter("status = 'skipped'")
        .select("load_id", "table_name")
    )
    assert as_multiset(skipped_df) == as_multiset(
        [(second_run.load_id, PRODUCTS), (second_run.load_id, SALES)]
    )


def test_initial_load_fails_on_invalid_date_unless_quarantine_is_enabled(spark, store):
    table = SalesTable(store)
    raw_df = lines(spark, ("A", 1, 20240105, 1), ("A", 1, 20240230, 2))
    with pytest.raises(PySparkException, match="20240230"):
        table.load(raw_df)
    table.load(raw_df, forgiving=True)
    assert (table.lines().count(), table.rejected().first().reason) == (1, "order_date")


def test_late_arriving_order_does_not_rewrite_existing_files(spark, sales_table):
    files_before = set(sales_table.lines().inputFiles())
    sales_table.merge(lines(spark, ("late", 1, 20240120, 16)))
    assert files_before < set(sales_table.lines().inputFiles())
    assert (day("2024-01-01"), "P", 3, 25, 3) in as_multiset(sales_table.summary())

    sales_table.merge(lines(spark, ("late", 1, 20240220, 32), ("A", 1, 20240105, 64)))
    assert sorted(row.sls_sales for row in sales_table.lines().collect()) == [
        2,
        4,
        8,
        32,
        64,
    ]
    assert (day("2024-01-01"), "P", 2, 72, 2) in as_multiset(sales_table.summary())


def test_failed_sales_merge_rolls_back_and_can_be_retried(
    spark, sales_table, monkeypatch
):
    def fail_on_quarantine_append(
        transaction, name, rows, original_append=Transaction.append
    ):
        if name == QUARANTINE:
            raise OSError("disk full")
        original_append(transaction, name, rows)

    delta_df = lines(spark, ("A", 1, 20240105, 100))
    before = (as_multiset(sales_table.lines()), as_multiset(sales_table.summary()))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "append", fail_on_quarantine_append)
        sales_table.merge(delta_df)
    assert (
        as_multiset(sales_table.lines()),
        as_multiset(sales_table.summary()),
    ) == before
    sales_table.merge(delta_df)
    assert sorted(row.sls_sales for row in sales_table.lines().collect()) == [
        2,
        4,
        8,
        100,
    ]


def test_surrogate_keys_are_stable_and_unmatched_sales_are_backfilled(spark, store):
    keys = customer_keys(store)
    sales = KeyedSales(store)
    keys.extend(
        customers(
            spark, (20, "A", None), (10, "A", None), (10, "B", None), (None, "A", None)
        ).select("cst_id")
    )
    sales.load(
        silver_sales(
            lines(
                spark,
                *[("A", customer_id, 0, 1) for customer_id in (20, 5, 5, 99, None)],
            )
        ),
        keys.read(),
    )
    for _ in range(2):
        keys.extend(
            customers(spark, (30, "A", None), (5, "A", None), (20, "A", None)).select(
                "cst_id"
            )
        )
        sales.backfill(keys.read())
        assert as_multiset(keys.compare_with_renumbering()) == as_multiset(
            [(10, 1, False, 2), (20, 2, False, 3), (5, 3, True, 1), (30, 4, True, 4)]
        )
        assert as_multiset(
            sales.read().select("sls_cust_id", "customer_key", "backfilled")
        ) == as_multiset(
            [
                (20, 2, False),
                (5, 3, True),
                (5, 3, True),
                (99, None, False),
                (None, None, False),
            ]
        )


@pytest.fixture
def star(spark, store):
    """Load a star schema where customer 20 has two locations and sales reference late-arriving customer 5 and product P."""
    feeds = {
        CUSTOMERS: customers(spark, (20, "A", "2024-01-01")),
        PRODUCTS: make_product_versions(spark, (1, "X", "2024-01-01")),
        SALES: lines(
            spark,
            ("A", 20, 20240105, 1),
            ("B", 5, 20240205, 2),
            ("C", None, 20240305, 4),
        ),
        LOCATIONS: extract(spark, LOCATIONS, [("C", "US"), ("C", "DE")]),
    }
    star = IncrementalStar(store)
    star.load(
        Tables(lambda feed: feeds[feed] if feed in feeds else extract(spark, feed, [])),
        TODAY,
    )
    return star


@pytest.fixture
def star_delta(spark):
    feeds = {
        CUSTOMERS: customers(spark, (5, "B", "2024-06-01"), (1, "C", "2024-06-01")),
        PRODUCTS: make_product_versions(
            spark, (2, "P", "2023-01-01"), (3, "X", "2024-06-01")
        ),
        SALES: lines(spark, ("C", 1, 20240305, 8), (None, 7, 20240605, 16)),
    }
    return Tables(feeds.get)


def collect_star_rows(star):
    snapshot = star.read()
    return (
        as_multiset(
            snapshot.dim_customers.select(
                "customer_key", "customer_id", "first_name", "country", "is_inferred"
            )
        ),
        as_multiset(
            snapshot.dim_products.select(
                "product_key", "product_number", "product_id", "is_inferred"
            )
        ),
        as_multiset(
            snapshot.fact_sales.select(
                "order_number", "product_key", "customer_key", "sales_amount"
            )
        ),
    )


def test_late_arriving_dimensions_update_inferred_members_without_rewriting_facts(
    star, star_delta
):
    assert collect_star_rows(star) == (
        as_multiset([(1, 5, None, None, True), (2, 20, "A", "Germany", False)]),
        as_multiset([(1, "P", None, True), (2, "X", 1, False)]),
        as_multiset([("A", 1, 2, 1), ("B", 1, 1, 2), ("C", 1, None, 4)]),
    )
    pre_march_files = {
        file for file in star.read().fact_sales.inputFiles() if "2024-03-01" not in file
    }
    known_customers = [
        (1, 5, "B", "Germany", False),
        (2, 20, "A", "Germany", False),
        (3, 1, "C", "Germany", False),
    ]
    for _ in range(2):
        star.merge(star_delta)
        assert collect_star_rows(star) == (
            as_multiset([*known_customers, (4, 7, None, None, True)]),
            as_multiset([(1, "P", 2, False), (2, "X", 3, False)]),
            as_multiset(
                [("A", 1, 2, 1), ("B", 1, 1, 2), ("C", 1, 3, 8), (None, 1, 4, 16)]
            ),
        )
    assert len(pre_march_files) == 2 and pre_march_files < set(
        star.read().fact_sales.inputFiles()
    )


def test_erp_extracts_update_otherwise_unchanged_dimension_rows(spark, star):
    feeds = {
        DEMOGRAPHICS: [("NASC", day("1980-01-01"), "F")],
        LOCATIONS: [("-C", "Peru"), (None, "Chile")],
        CATEGORIES: [("AA_BB", "Camp", "Tents", "No")],
    }
    star.merge(
        Tables(lambda feed: extract(spark, feed, feeds.get(feed, []))),
        erp_feeds=feeds,
        as_of=TODAY,
    )
    snapshot = star.read()
    assert as_multiset(
        snapshot.dim_customers.select("country", "birthdate")
    ) == as_multiset([(None, None), ("Peru", day("1980-01-01"))])
    assert as_multiset(
        snapshot.dim_products.select("product_number", "category")
    ) == as_multiset([("P", None), ("X", "Camp")])


def test_compaction_drops_superseded_rows_and_preserves_query_results(
    star, star_delta, store
):
    star.merge(star_delta)
    before = (
        collect_star_rows(star),
        as_multiset(CustomerTable(store).read()),
        as_multiset(ProductHistory(store).read()),
    )
    assert store.read("dim_customers").count() > 4
    compact_tables(store)
    assert store.read("dim_customers").count() == 4
    assert (
        collect_star_rows(star),
        as_multiset(CustomerTable(store).read()),
        as_multiset(ProductHistory(store).read()),
    ) == before
    star.merge(star_delta)
    assert collect_star_rows(star) == before[0]


def test_star_merge_rolls_back_all_tables_when_last_step_fails(
    star, star_delta, store, monkeypatch
):
    def fail_on_products_append(
        transaction, name, rows, original_append=Transaction.append
    ):
        if name == "dim_products":
            raise OSError("disk full")
        original_append(transaction, name, rows)

    version = store.current().version
    before = collect_star_rows(star)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "append", fail_on_products_append)
        star.merge(star_delta)
    assert (store.current().version, collect_star_rows(star)) == (version, before)
    assert (customer_keys(store).read().count(), star.silver()[CUSTOMERS].count()) == (
        2,
        1,
    )


def test_merge_fails_before_initial_load(store, star_delta):
    with pytest.raises(LookupError, match="nothing to merge into"):
        IncrementalStar(store).merge(star_delta)
