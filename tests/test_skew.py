"""End-to-end jobs keep balanced tasks when one customer, one product and one order each have a third of the rows.

AQE skew join optimization is disabled, so the jobs must handle join skew themselves. The advisory partition size, at
which Spark splits a month that is rebalanced for writing, is scaled down to match the input.
"""

import pytest
from pyspark.sql import functions as F
from starloom.incremental import queries as incremental
from starloom.incremental.history import sales_at_product_version
from starloom.jobs import queries as jobs
from starloom.plans.extracts import build_silver_tables
from starloom.sources import feeds
from tests.event_log import EventLog
from tests.support import day, run_sql, session_settings

NUM_TASKS = 16
# A task is overloaded if it exceeds both this fraction of its stage's rows and this minimum row count.
FAIR_SHARE, HANDFUL = 0.2, 300


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    ((customer_id, product_key),) = run_sql(
        sample_dir, f"SELECT mode(sls_cust_id), mode(sls_prd_key) FROM {feeds.SALES}"
    )
    ((one_time_buyer_key,),) = run_sql(
        sample_dir,
        f"""
        SELECT cst_key FROM $silver_customers JOIN {feeds.SALES} ON sls_cust_id = cst_id
        WHERE cst_key LIKE 'CU%' GROUP BY 1 HAVING count(*) = 1 ORDER BY 1 LIMIT 1
        """,
    )
    # Each mapping overwrites an independently sampled third of its table's rows.
    hot_values = {
        feeds.SALES: [
            {"sls_cust_id": customer_id},
            {"sls_prd_key": product_key},
            {"sls_ord_num": "SO-HOT"},
        ],
        feeds.CUSTOMERS: [{"cst_id": customer_id}, {"cst_key": "CU1"}],
        feeds.PRODUCTS: [
            {
                "prd_key": f"AA-BB-{product_key}",
                "prd_id": 1,
                "prd_start_dt": day("2022-01-01"),
            }
        ],
        feeds.DEMOGRAPHICS: [{"cid": one_time_buyer_key}, {"bdate": day("1980-01-01")}],
        feeds.LOCATIONS: [{"cid": "CU2"}],
    }
    output_dir = tmp_path_factory.mktemp("skewed")
    extracts = feeds.read_extracts(spark, sample_dir)
    for name in feeds.EXTRACT_COLUMNS:
        df = extracts[name]
        for seed, values in enumerate(hot_values.get(name, [])):
            overrides = {
                column: F.when(F.col("hot"), value).otherwise(F.col(column))
                for column, value in values.items()
            }
            df = (
                df.withColumn("hot", F.rand(seed) < 1 / 3)
                .withColumns(overrides)
                .drop("hot")
            )
        df.repartition(NUM_TASKS).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture
def overloaded_tasks(spark, cluster_like):
    """Yield a function that runs a job and returns (max task rows, total rows) for each skewed stage."""

    def find_overloaded_tasks(job):
        event_log = EventLog(spark)
        job().write.format("noop").mode("append").save()
        stage_stats = [
            (max(row_counts), sum(row_counts))
            for row_counts in event_log.shuffled_rows()
        ]
        return [
            (max_rows, total)
            for max_rows, total in stage_stats
            if max_rows > max(FAIR_SHARE * total, HANDFUL)
        ]

    settings = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with session_settings(spark, settings):
        yield find_overloaded_tasks


def test_product_version_join_handles_product_and_date_skew(
    spark, skewed_dir, overloaded_tasks
):
    silver_tables = build_silver_tables(spark, skewed_dir)
    sales_df = silver_tables[feeds.SALES].withColumn(
        "sls_order_dt", F.least("sls_order_dt", F.lit(day("2022-01-01")))
    )
    assert (
        overloaded_tasks(
            lambda: sales_at_product_version(sales_df, silver_tables[feeds.PRODUCTS])
        )
        == []
    )


def test_naive_join_on_skewed_key_overloads_a_task(spark, skewed_dir, overloaded_tasks):
    sales_df = feeds.read_extracts(spark, skewed_dir)[feeds.SALES]
    assert overloaded_tasks(
        lambda: sales_df.join(sales_df.groupBy("sls_cust_id").count(), "sls_cust_id")
    )
