"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from starloom.jobs.export import export_star, read_star
from starloom.plans.extracts import (
    build_silver_sales,
    build_silver_tables,
    build_star_schema,
)
from starloom.plans.silver import validate_sales
from starloom.reports import queries as reports
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    SALES,
    read_extracts,
)
from tests.support import as_multiset, day, explain_plan, session_settings

# Methods with more bytes of bytecode than this are interpreted rather than JIT-compiled, which is ten times slower.
JIT_LIMIT = 8_000


@pytest.mark.parametrize("feed", [SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES])
def test_row_level_cleansing_has_no_shuffle_or_python_udf(spark, sample_dir, feed):
    assert not re.search(
        "Exchange|Python", explain_plan(build_silver_tables(spark, sample_dir)[feed])
    )


def test_customer_dedup_pushes_filter_to_scan_and_group_limit_below_shuffle(
    spark, sample_dir
):
    pre_shuffle_plan = explain_plan(
        build_silver_tables(spark, sample_dir)[CUSTOMERS]
    ).split("Exchange")[-1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "PushedFilters: [IsNotNull(cst_id)]" in pre_shuffle_plan


def test_top_products_pushes_group_limit_below_shuffle(spark, sample_dir):
    plan = explain_plan(reports.top_products_per_country(spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[country.* 10, Partial", plan)


def test_report_prunes_unused_sales_columns(spark, sample_dir):
    plan = explain_plan(
        reports.rolling_active_customers(spark, sample_dir), "formatted"
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<sls_cust_id:bigint,sls_order_dt:int>"
    ]


def test_report_skips_unneeded_surrogate_key_assignment(spark, sample_dir):
    assert not any(
        "_key-" in file
        for file in reports.revenue_by_country_year(spark, sample_dir).inputFiles()
    )


def test_fact_plan_does_not_force_broadcast_or_single_partition(
    spark, sample_dir, cluster_like
):
    assert not re.search(
        "Broadcast|SinglePartition|Cartesian|Python",
        explain_plan(build_star_schema(spark, sample_dir).fact_sales),
    )


def test_stored_star_date_range_uses_partition_pruning_and_predicate_pushdown(
    spark, store, sample_dir, cluster_like
):
    export_star(build_silver_tables(spark, sample_dir), store)
    star = read_star(store)
    march = (day("2024-03-01"), day("2024-03-31"))
    filtered = star.lines("country", "category").filter(
        "order_date BETWEEN '2024-03-01' AND '2024-03-31'"
    )
    pruned = star.lines("country", "category", during=march)
    for lines in (filtered, pruned):
        plan = explain_plan(lines, "formatted")
        assert "_salt" in plan and re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(order_date", plan
        )
    assert re.search(
        r"PartitionFilters: .*order_year#\d+ >= 2024", explain_plan(pruned, "formatted")
    )
    assert (
        as_multiset(pruned)
        == as_multiset(filtered)
        == as_multiset(
            build_star_schema(spark, sample_dir).lines(
                "country", "category", during=march
            )
        )
    )


def test_sales_codegen_method_size_stays_below_jit_limit(spark, sample_dir):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        raw = read_extracts(spark, sample_dir)[SALES]
        for df in (
            build_silver_sales(spark, sample_dir),
            *validate_sales(raw),
            build_star_schema(spark, sample_dir).fact_sales,
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < 0.85 * JIT_LIMIT
