"""Test that data quality checks report the correct row counts and pass/fail status."""

import pytest

from starloom.quality import queries
from starloom.quality.checks import (
    CHECKS,
    condition_check,
    run_checks,
    uniqueness_check,
)
from starloom.session import create_local_dataframe
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import as_multiset, run_sql

SILVER_DEFINITIONS = {
    CUSTOMERS: "silver_customers",
    PRODUCTS: "silver_products",
    SALES: "silver_sales",
    DEMOGRAPHICS: "silver_demographics",
    LOCATIONS: "silver_locations",
    CATEGORIES: "silver_categories",
}


def test_check_passes_within_tolerance_and_fails_on_empty_table(spark):
    df = create_local_dataframe(spark, [(1,), (1,), (None,), (None,), (-2,)], "n int")
    checks = [
        uniqueness_check("n"),
        condition_check("negative", "n < 0", 0.2),
        condition_check("missing", "n IS NULL", 0.2),
    ]
    assert as_multiset(run_checks(df, checks)) == as_multiset(
        [
            ("repeated_n", 5, 1, 0.2, 0.0, False),
            ("negative", 5, 1, 0.2, 0.2, True),
            ("missing", 5, 2, 0.4, 0.2, False),
        ]
    )
    assert as_multiset(run_checks(df.limit(0), checks[:1])) == as_multiset(
        [("repeated_n", 0, 0, None, 0.0, False)]
    )


@pytest.mark.parametrize(
    ("extracts", "all_pass"), [("sample_dir", True), ("messy_dir", False)]
)
def test_load_invariants_hold_and_source_violations_are_counted(
    spark, request, extracts, all_pass
):
    data_dir = request.getfixturevalue(extracts)
    expected = []
    for table, checks in CHECKS.items():
        count_exprs = ", ".join(
            check.failed_rows if check.tolerance else "0" for check in checks
        )
        definition = SILVER_DEFINITIONS.get(table, table)
        ((row_count, *failed_counts),) = run_sql(
            data_dir, f"SELECT count(*), {count_exprs} FROM ${definition}"
        )
        expected += [
            (table, check.name, row_count, count)
            for check, count in zip(checks, failed_counts)
        ]

    results = queries.warehouse_checks(spark, data_dir).collect()
    assert as_multiset(row[:4] for row in results) == as_multiset(expected)
    assert all(row.passed for row in results) == all_pass, [
        row for row in results if not row.passed
    ]
