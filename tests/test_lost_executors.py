"""Tests that results are unchanged when some shuffle output is lost and recomputed, as after an executor failure.

Salts and slices depend on the input partitioning. A retried task must assign its rows to the same partitions as the
original attempt, or rows would be dropped and duplicated.
"""

import pytest
from pyspark.sql import functions as F

from starloom.operators.history import drop_one_per_key, close_validity_ranges
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import assign_surrogate_key, running_totals
from tests.support import as_multiset

pytestmark = pytest.mark.usefixtures("cluster_like")


def join_with_both_sides_salted(df):
    lookup_df = df.filter("value < 2").select(
        F.col("key").alias("id"), F.col("value").alias("label")
    )
    return lookup_join(
        df, lookup_df, "key", "id", ["label"], hot={"key": [0], "id": [1]}
    )


OPERATORS = {
    "lookup": lambda df: join_with_both_sides_salted(df).repartition("day"),
    "validity ranges": lambda df: close_validity_ranges(df, ["key"], "day", "end"),
    "all but one": lambda df: drop_one_per_key(df, df.columns),
    "surrogate keys": lambda df: assign_surrogate_key(df, df.columns, "id").repartition(
        "key"
    ),
    "running totals": lambda df: running_totals(
        df, ["key"], ["day", "value"], {"sum": F.col("value")}
    ),
}


def shuffle_ids(tracker):
    return {
        int(id_) for id_ in tracker.shuffleStatuses().keySet().mkString(" ").split()
    }


def run_with_shuffle_loss(spark, operator):
    """Run an operator, unregister the output of every second map task, rerun the same plan, and return both results."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    input_df = spark.range(0, 600, 1, 6).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS key",
        "date_from_unix_date(int(id % 3)) AS day",
        "id % 5 AS value",
    )

    existing_shuffle_ids = shuffle_ids(tracker)
    result_df = operator(input_df)
    before = as_multiset(result_df)
    for shuffle_id in shuffle_ids(tracker) - existing_shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    return before, as_multiset(result_df)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_after_shuffle_loss(spark, operator):
    before, after = run_with_shuffle_loss(spark, operator)
    assert before and after == before


def test_nondeterministic_salt_changes_results_after_shuffle_loss(spark, monkeypatch):
    random_col = F.reflect(F.lit("java.lang.Math"), F.lit("random")).cast("double")
    monkeypatch.setattr(
        "starloom.operators.joins.salt",
        lambda num_salts, *_: (random_col * num_salts).cast("int"),
    )
    before, after = run_with_shuffle_loss(
        spark, lambda df: join_with_both_sides_salted(df).repartition("day")
    )
    assert after != before
