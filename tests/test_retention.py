"""Test how compaction and erasure affect query results and stored files."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from starloom.clock import LOAD_TIME, RETENTION_CUTOFF
from starloom.incremental.queries import compact_warehouse
from starloom.jobs import erasure
from starloom.jobs.export import export_star
from starloom.sources.feeds import CUSTOMERS, DEMOGRAPHICS, FEEDS, LOCATIONS, SALES
from starloom.sources.snapshots import TableSet
from tests.support import as_multiset, extract, run_sql

TOTALS_SQL = """
    SELECT count(*), count(DISTINCT cells), ifnull(sum(len([cell FOR cell IN cells IF cell ISNULL])), 0)
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM ({}))
"""
MERGED_SQL = {
    "crm_cust_info": "SELECT * EXCLUDE (merge_action) FROM $merged_customers",
    "crm_prd_info": "FROM $merged_product_versions",
    "crm_prd_sales_details": "FROM $merged_sales",
}
AFTER_ERASURE_SQL = """
    WITH gone_ids AS $expired_customer_ids, gone_numbers AS $expired_customer_numbers,
    kept_customers AS (
        FROM crm_cust_info AS c ANTI JOIN gone_ids USING (cst_id)
        ANTI JOIN gone_numbers AS n ON c.cst_id ISNULL AND c.cst_key = n.cst_key
    ),
    kept_demographics AS (FROM erp_cust_az12 ANTI JOIN gone_numbers ON regexp_replace(cid, '^NAS', '') = cst_key),
    kept_locations AS (FROM erp_loc_a101 ANTI JOIN gone_numbers ON replace(cid, '-', '') = cst_key),
    kept_sales AS (
        SELECT * REPLACE (if(sls_cust_id IN (FROM gone_ids), NULL, sls_cust_id) AS sls_cust_id)
        FROM crm_prd_sales_details
    )
    FROM (
        WITH crm_cust_info AS (FROM kept_customers), erp_cust_az12 AS (FROM kept_demographics),
        erp_loc_a101 AS (FROM kept_locations), crm_prd_sales_details AS (FROM kept_sales)
        FROM {}
    )
"""
SILVER = ["customers", "products", "sales", "demographics", "locations", "categories"]
TABLES = {
    **{("bronze", feed): feed for feed in FEEDS},
    **{("silver", feed): f"$silver_{name}" for feed, name in zip(FEEDS, SILVER)},
    **{
        ("gold", name): f"${name}"
        for name in ("dim_customers", "dim_products", "fact_sales")
    },
}


def test_compaction_retains_only_live_rows(spark, messy_dir, cluster_like):
    report = {
        row.table_name: row for row in compact_warehouse(spark, messy_dir).collect()
    }
    assert report.keys() == MERGED_SQL.keys()
    for name, row in report.items():
        assert [(row.row_count, row.distinct_rows, row.null_cells)] == run_sql(
            messy_dir, TOTALS_SQL.format(MERGED_SQL[name])
        )
        assert (
            row.stored_rows == row.row_count and 0 < row.files_after < row.files_before
        )


def test_discard_superseded_only_deletes_directories_written_by_this_process(
    spark, store, tmp_path
):
    for row_count in (1, 2):
        store.replace({"t": spark.range(row_count)})
    external_store = TableSet(
        spark, str(shutil.copytree(store.root, tmp_path / "foreign"))
    )
    (skipped_path,) = external_store.discard_superseded(keep_versions=1)
    assert Path(skipped_path).exists() and external_store.at(1).read("t").count() == 1

    assert (
        store.discard_superseded(keep_versions=2) == []
        and store.at(1).read("t").count() == 1
    )
    assert store.discard_superseded(keep_versions=1) == []
    assert (
        len(list(Path(store.root, "t").glob("load=*"))) == 1
        and store.read("t").count() == 2
    )


def test_erasure_rejects_tables_not_derived_from_bronze(spark, warehouse):
    warehouse.incremental.replace({"t": spark.range(1)})
    with pytest.raises(ValueError, match="no one was erased"):
        erasure.erase_inactive(warehouse, RETENTION_CUTOFF, LOAD_TIME)
