"""Tests that lookups optimized to avoid a shuffle return the same rows as a regular join."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join_and_cluster
from starloom.operators.pages import lookup_by_position
from tests.support import as_multiset, session_settings


def test_lookup_by_position_matches_left_join(spark):
    dimension_df = spark.range(-5, 3_000).selectExpr(
        "nullif(id, 2999) AS key",
        "if(id % 7 = 0 OR id > 2047, NULL, repeat('é', id % 3)) AS few_texts",
        "nullif('N' || id % if(id < 1024, 128, 129), 'N5') AS many_texts",
        "if(id % 5 = 0 OR id < 0, NULL, 30 * id - 4000) AS near",
        "if(id % 2 = 0, 9223372036854775807, -abs(id) - 2) AS far",
        "date_add(DATE '2024-01-01', int(nullif(id % 9, 0))) AS day",
        "int(nullif(id % 4, 0)) AS cost",
    )
    fact_df = spark.range(8_000).selectExpr(
        "nullif(id div 2 - 100, 50) AS key", "id % 3 AS amount"
    )
    expected_df = fact_df.join(dimension_df, "key", "left")
    joined_df = lookup_by_position(
        fact_df, dimension_df, "key", dimension_df.columns[1:]
    )
    assert joined_df.dtypes == expected_df.dtypes and as_multiset(
        joined_df
    ) == as_multiset(expected_df)


@pytest.mark.parametrize(
    "key, text, threshold",
    [
        ("2 * id", "'a'", "1m"),
        ("if(id = 5, 6, id)", "'a'", "1m"),
        ("bigint(NULL)", "'a'", "1m"),
        ("id", "sha2(string(id), 256)", "1k"),
        ("id", "'a'", "-1"),
    ],
    ids=["gaps", "repeats", "no keys", "too large", "no broadcasts"],
)
def test_lookup_by_position_returns_none_for_unsupported_dimensions(
    spark, key, text, threshold
):
    dimension_df = spark.range(1_000).selectExpr(f"{key} AS key", f"{text} AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            lookup_by_position(
                spark.range(10).toDF("key"), dimension_df, "key", ["text"]
            )
            is None
        )


@pytest.mark.parametrize("hot", [{}, {"buyer": {0: 2_000, None: 1_000}}])
def test_clustered_lookup_matches_left_join_with_few_partitions_per_month(
    spark, cluster_like, hot
):
    fact_df = spark.range(6_000).selectExpr(
        "nullif(id % 11, 3) AS month",
        "if(id < 2000, 0, if(id < 3000, NULL, id % 70)) AS buyer",
        "id % 5 AS amount",
    )
    buyers_df = spark.range(60).selectExpr(
        "nullif(id, 9) AS id", "nullif(10 * id, 70) AS key"
    )
    joined_df = lookup_join_and_cluster(
        fact_df,
        buyers_df,
        "buyer",
        "id",
        ["key"],
        by="month",
        hot=hot,
        spread_by=["amount"],
    )
    assert as_multiset(joined_df) == as_multiset(
        fact_df.join(buyers_df, F.col("buyer") == F.col("id"), "left").drop("id")
    )
    assert len(as_multiset(joined_df.select("month", F.spark_partition_id()))) < 11 + 8
