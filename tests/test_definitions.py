"""Tests that queries expressible in SQL return exactly the same results as their reference SQL."""

import pytest

from starloom.identity import queries as identity
from starloom.incremental import queries as incremental
from starloom.jobs import queries as jobs
from starloom.plans import queries as plans
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from tests.messy import write_messy_extracts
from tests.support import assert_matches_sql

# Queries whose reference SQL definition has the same name as the query.
JOBS_WITH_SAME_NAME_SQL = [
    jobs.silver_customers,
    jobs.silver_products,
    jobs.silver_sales,
    jobs.silver_demographics,
    jobs.silver_locations,
    jobs.silver_categories,
    plans.dim_customers,
    plans.dim_products,
    plans.fact_sales,
    plans.drop_null_keys,
    plans.latest_per_key,
    plans.trim_columns,
    plans.decode_marital_status,
    plans.decode_gender_code,
    plans.decode_product_line,
    plans.default_if_null,
    plans.split_composite_key,
    plans.close_validity_ranges,
    plans.current_rows,
    plans.int_to_date,
    plans.repair_amount,
    plans.repair_price,
    plans.strip_prefix,
    plans.null_future_dates,
    plans.normalize_gender,
    plans.remove_separator,
    plans.normalize_country,
    plans.with_load_timestamp,
    plans.join_demographics,
    plans.join_location,
    plans.join_category,
    plans.prefer_source,
    plans.select_rename,
    plans.assign_surrogate_key,
    plans.lookup_product_key,
    plans.lookup_customer_key,
    quality.delivery_changes,
    quality.profile_feeds,
    quality.code_value_audit,
    quality.gender_source_conflicts,
    quality.dropped_customer_records,
    quality.product_history_audit,
    quality.sales_repair_audit,
    quality.sales_date_audit,
    quality.repeated_sales_lines,
    quality.price_outliers,
    quality.layer_reconciliation,
    quality.join_key_audit,
    quality.orphan_key_audit,
    quality.crm_erp_coverage,
    identity.duplicate_customer_candidates,
    identity.customer_identity_groups,
    incremental.stable_customer_keys,
    incremental.stable_product_keys,
    incremental.product_dimension_diff,
    incremental.revenue_restatement,
    incremental.customer_history,
    incremental.sales_at_customer_version,
    incremental.sales_at_product_version,
    reports.revenue_by_country_year,
    reports.business_totals,
    reports.monthly_sales_trend,
    reports.demographic_cube,
    reports.category_rollup,
    reports.product_report,
    reports.product_yearly_change,
    reports.top_products_per_country,
    reports.product_abc_classes,
    reports.margin_by_product_line,
    reports.price_volume_split,
    reports.customer_report,
    reports.rfm_scores,
    reports.cohort_retention,
    reports.rolling_active_customers,
    reports.order_summary,
    reports.customer_order_sequence,
    reports.shipping_performance,
    reports.daily_backlog,
    reports.products_bought_together,
    reports.frequent_subcategory_sets,
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_messy_extracts(tmp_path_factory.mktemp("empty"), seed=0, scale=0)


@pytest.mark.parametrize("extracts", ["sample_dir", "messy_dir", "empty_dir"])
def test_delivery_outcomes_match_reference_sql(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    outcomes_df = jobs.load_bronze_deliveries(spark, data_dir)
    assert_matches_sql(
        outcomes_df.drop("error_message"), data_dir, "FROM $delivery_outcomes"
    )
    assert all(
        (row.status == "failed") == bool(row.error_message)
        for row in outcomes_df.collect()
    )
