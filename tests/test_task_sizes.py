"""High-cardinality aggregations split their input into small tasks. All sales data here is synthetic."""

import pytest

from starloom.clock import TODAY
from starloom.jobs.export import yearly_coverage
from starloom.operators import skew
from starloom.operators.profiling import table_totals
from starloom.plans.star import StoredStar
from starloom.reports.customers import customer_report
from starloom.reports.products import category_rollup, product_report
from starloom.reports.revenue import business_totals
from starloom.scratch import pin
from tests.event_log import EventLog
from tests.support import as_multiset

NUM_SALES_LINES = 200_000


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema whose fact table is a single file, which Spark reads in one task."""
    fact_df = spark.range(NUM_SALES_LINES, numPartitions=1).selectExpr(
        "'SO' || id AS order_number",
        "id % 997 AS product_key",
        "id % 991 AS customer_key",
        *[
            f"date_add(DATE '2021-01-01', int(id % 983)) AS {name}_date"
            for name in ("order", "ship", "due")
        ],
        *[f"1 AS {name}" for name in ("sales_amount", "quantity", "price")],
    )
    keys_df = spark.range(1_000, numPartitions=1)
    customers_df = keys_df.selectExpr(
        "id AS customer_key", "id AS customer_id", "'Peru' AS country"
    )
    products_df = keys_df.selectExpr(
        "id product_key", "'P' || id product_number", "'A' category", "'B' subcategory"
    )
    return StoredStar(*[pin(df, "star") for df in (customers_df, products_df, fact_df)])


@pytest.fixture
def assert_small_tasks(spark, monkeypatch):
    """Return a function asserting that a lower target task size gives a job more tasks and the same results."""

    def check_task_sizes(job):
        expected_rows = as_multiset(job())
        monkeypatch.setattr(skew, "_TASK_BYTES", 1 << 15)
        event_log = EventLog(spark)
        assert as_multiset(job()) == expected_rows
        rows_per_task = next(
            counts
            for counts in event_log.shuffled_rows()
            if sum(counts) >= NUM_SALES_LINES
        )
        assert (
            sum(rows_per_task) == NUM_SALES_LINES
            and max(rows_per_task) < NUM_SALES_LINES / 16
        )

    return check_task_sizes


def test_control_totals(star, assert_small_tasks):
    assert_small_tasks(lambda: table_totals(star.fact_sales, "sales_amount"))


def test_yearly_coverage(star, assert_small_tasks):
    assert_small_tasks(lambda: yearly_coverage(star))


def test_category_rollup(star, assert_small_tasks):
    assert_small_tasks(lambda: category_rollup(star))


def test_business_totals(star, assert_small_tasks):
    assert_small_tasks(lambda: business_totals(star))


def test_product_report(star, assert_small_tasks):
    assert_small_tasks(lambda: product_report(star))


def test_customer_report(star, assert_small_tasks):
    assert_small_tasks(lambda: customer_report(star, TODAY))
