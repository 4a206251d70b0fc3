"""Test that jobs shuffle no more rows or bytes than necessary. All sales data here is synthetic."""

import pytest
from pyspark.sql import functions as F

from starloom.clock import TODAY
from starloom.incremental.restatement import revenue_restatement
from starloom.incremental.star import IncrementalStar
from starloom.models import anomalies, recommendations
from starloom.operators import profiling
from starloom.scratch import pin
from starloom.sources.feeds import CUSTOMERS, LOCATIONS, SALES, Tables
from tests.event_log import EventLog
from tests.support import as_multiset, day, extract, session_settings

CUTOFF = day("2024-07-01")
NUM_SALES_LINES = 40_000


def sales(spark, num_lines, customer, product, order="id"):
    """Generate silver sales lines. `customer`, `product` and `order` are SQL expressions over the row index `id`."""
    return spark.range(num_lines, numPartitions=4).selectExpr(
        f"'SO' || ({order}) AS sls_ord_num",
        f"format_string('P%03d', {product}) AS sls_prd_key",
        f"bigint({customer}) AS sls_cust_id",
        "DATE '2024-01-01' AS sls_order_dt",
        *[f"1 AS sls_{name}" for name in ("sales", "quantity", "price")],
    )


def test_best_seller_recommendations_avoid_shuffling_all_candidates(spark):
    retail_sales = sales(spark, 2_000, "id", "0")
    reseller_sales = sales(spark, 100, "-1", "if(id = 70, 0, id)")
    log = EventLog(spark)
    recommendations_df = recommendations.recommend_best_sellers(
        retail_sales.union(reseller_sales).union(sales(spark, 150, "-2", "id")),
        CUTOFF,
        count=40,
    )
    assert sum(log.sent("Records")) < 2_000 * 20
    expected_items = {-1: [70, *range(100, 139)], 0: range(1, 41)}
    expected = [
        (customer_id, rank, f"P{n:03}")
        for customer_id, items in expected_items.items()
        for rank, n in enumerate(items, 1)
    ]
    assert as_multiset(
        recommendations_df.filter("customer_id <= 0").drop("score")
    ) == as_multiset(expected)


def test_anomaly_scores_shuffle_sales_only_by_product_and_order(spark, cluster_like):
    products = spark.range(10).selectExpr(
        "format_string('P%03d', id) AS product_number", "'C' || id AS category"
    )
    customers = spark.range(20).selectExpr("id AS customer_id", "'Peru' AS country")
    log = EventLog(spark)
    sales_df = sales(spark, 20_000, "id div 1000", "id % 10", order="id div 10")
    ranked = anomalies.sales_anomaly_scores(sales_df, products, customers)
    assert as_multiset(ranked.select("line_count", "anomaly_rank")) == {(10, 1): 2_000}
    assert sum(log.sent("Records")) < 3 * 20_000


def test_control_totals_shuffle_only_candidate_duplicates(spark, cluster_like):
    df = pin(
        spark.range(10_000).selectExpr(
            "sha2(string(id % 9900), 512) AS text", "2 AS amount"
        ),
        "rows",
    )
    log = EventLog(spark)
    assert profiling.table_totals(df, "amount").collect() == [
        (10_000, 9_900, 0, 20_000)
    ]
    assert sum(log.sent("Bytes")) < 10_000 * 32


@pytest.mark.parametrize("most_hashes", [0, 10])
def test_control_totals_handle_hash_collisions(
    spark, cluster_like, monkeypatch, most_hashes
):
    monkeypatch.setattr(profiling, "_MOST_REPEATED_HASHES", most_hashes)
    df = spark.sql("VALUES (1, NULL), (NULL, 1), (NULL, 1), (NULL, NULL) AS rows(a, b)")
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 2
    assert profiling.table_totals(df).collect() == [(4, 3, 5, None)]


def test_training_does_not_materialize_per_customer_latent_factors(
    spark, cluster_like, monkeypatch
):
    pinned_columns = []
    monkeypatch.setattr(
        recommendations,
        "pin",
        lambda rows, label: pinned_columns.append(rows.columns) or pin(rows, label),
    )
    sales_df = sales(spark, 600, "id div 3", "id % 50").union(
        sales(spark, 45, "-1", "id")
    )
    recommendations_df = recommendations.product_recommendations(
        sales_df, CUTOFF, tastes=2, passes=2
    )
    assert recommendations_df.count() == 200 * 10 + 5
    assert not any(
        {"customer_id", "taste_0"} <= set(columns) for columns in pinned_columns
    )


def make_raw_feeds(spark, rows_by_feed):
    """Build raw feeds from the given rows. Feeds not in `rows_by_feed` are empty."""
    pinned = {
        feed: pin(extract(spark, feed, rows).coalesce(2), feed)
        for feed, rows in rows_by_feed.items()
    }
    return Tables(
        lambda feed: pinned[feed] if feed in pinned else extract(spark, feed, [])
    )


@pytest.fixture
def raw_feeds(spark):
    """Build feeds for 100 customers in Peru. Customer 0 has about 20% of the sales lines; only order 0 is from February."""
    customer_ids = [
        0 if n < NUM_SALES_LINES / 5 else n % 100 for n in range(NUM_SALES_LINES)
    ]
    rows_by_feed = {
        CUSTOMERS: [(n, f"C{n}", "Ann", "Lee", "S", "F", None) for n in range(100)],
        LOCATIONS: [(f"C{n}", "Peru") for n in range(100)],
        SALES: [
            (f"SO{n}", "P", customer_id, 20240105 if n else 20240205, 0, 0, 1, 1, 1)
            for n, customer_id in enumerate(customer_ids)
        ],
    }
    return make_raw_feeds(spark, rows_by_feed)


@pytest.fixture
def no_small_files(spark):
    """Keep broadcast joins enabled, but set the threshold too low for Spark to auto-broadcast any stored table."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        yield


def test_star_load_shuffles_sales_only_by_product_and_month(
    store, raw_feeds, no_small_files
):
    log = EventLog(store.spark)
    IncrementalStar(store).load(raw_feeds, TODAY)
    assert sum(log.sent("Records")) < 2.5 * NUM_SALES_LINES
    assert (
        store.read(SALES)
        .filter("customer_key = sls_cust_id + 1 AND product_key = 1")
        .count()
        == NUM_SALES_LINES
    )


def test_dimension_lookups_do_not_shuffle_stored_sales(
    store, raw_feeds, no_small_files
):
    IncrementalStar(store).load(raw_feeds, TODAY)
    log = EventLog(store.spark)
    enriched_sales = IncrementalStar(store).read().lines("country", "product_number")
    assert as_multiset(enriched_sales.select("country", "product_number")) == {
        ("Peru", "P"): NUM_SALES_LINES
    }
    assert sum(log.sent("Records")) < NUM_SALES_LINES / 10


def test_restatement_does_not_shuffle_unchanged_months(
    spark, store, raw_feeds, no_small_files
):
    sales_updates = [
        ("SO0", "P", 0, 20240205, 0, 0, 5, 1, 5),
        ("late", "P", 2, 20240120, 0, 0, 7, 1, 7),
    ]
    IncrementalStar(store).load(raw_feeds, TODAY)
    IncrementalStar(store).merge(
        make_raw_feeds(spark, {SALES: sales_updates, LOCATIONS: [("C1", "Chile")]}),
        erp_feeds=[LOCATIONS],
    )
    log = EventLog(spark)
    assert as_multiset(
        revenue_restatement(store.at(1), store.current()).drop("category")
    ) == as_multiset(
        [
            (
                day("2024-01-01"),
                "Peru",
                NUM_SALES_LINES - 1,
                7,
                0,
                -320,
                NUM_SALES_LINES - 1 + 7 - 320,
            ),
            (day("2024-01-01"), "Chile", 0, 0, 0, 320, 320),
            (day("2024-02-01"), "Peru", 1, 0, 4, 0, 5),
        ]
    )
    assert sum(log.sent("Records")) < NUM_SALES_LINES / 10
