"""Test that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from starloom.reports import queries
from starloom.reports.sketches import find_heavy_hitters
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT category, grain, date_trunc(nullif(grain, 'all'), order_date)::DATE, count(DISTINCT customer_key)
        FROM $wide_sales, unnest(['month', 'year', 'all']) AS grains (grain)
        WHERE customer_key NOTNULL AND order_date NOTNULL
        GROUP BY ALL
        """,
    )
    rows = queries.approx_distinct_buyers(spark, data_dir).collect()
    estimates = {row[:3]: row.buyer_estimate for row in rows}
    assert len(rows) == len(exact)
    for *group, buyer_count in exact:
        assert (
            abs(estimates[tuple(group)] - buyer_count) <= max(0.05 * buyer_count, 2)
            and estimates[tuple(group)] >= 1
        )


def test_approx_order_value_quantiles(spark, data_dir):
    values_by_year = dict(
        run_sql(
            data_dir,
            "SELECT year(order_date), list(revenue).list_sort() FROM $order_summary GROUP BY 1",
        )
    )
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert (
        len(rows)
        == len({(row.order_year, row.percent_point) for row in rows})
        == 5 * len(values_by_year)
    )
    for year, percentile, count, value in rows:
        values = values_by_year[year]
        target_rank = count * percentile / 100
        tolerance = count / 200 + 1
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 <= target_rank + tolerance
            and bisect_right(values, value) >= target_rank - tolerance
        )


def test_approx_heavy_keys(spark, data_dir):
    estimates = {
        row[:2]: row.line_estimate
        for row in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    for column in ("sls_cust_id", "sls_prd_key"):
        counts = dict(
            run_sql(
                data_dir,
                f"SELECT {column}::TEXT, count(*) FROM crm_prd_sales_details GROUP BY 1",
            )
        )
        total_lines, reported = sum(counts.values()), {
            key: n for (key_column, key), n in estimates.items() if key_column == column
        }
        assert {key for key, n in counts.items() if n >= 0.005 * total_lines} - {
            None
        } <= set(reported)
        assert all(
            key is not None and counts[key] >= 0.004 * total_lines for key in reported
        )
        assert all(
            abs(estimate - counts[key]) <= total_lines / 1000
            for key, estimate in reported.items()
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, cluster_like
):
    id_ = F.col("id")
    df = spark.range(2_000_000).withColumn(
        "key", F.when(id_ % 200 == 0, -1).when(id_ % 260 == 1, -2).otherwise(id_)
    )
    ((_, key, estimate),) = find_heavy_hitters(df, ["key"]).collect()
    assert key == "-1" and abs(estimate - 10_000) <= 2_000
    assert find_heavy_hitters(df.filter("key < -2"), ["key"]).collect() == []
