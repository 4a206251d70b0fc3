"""Tests for filtering and replicating documents with `apply_decisions`. All text here is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm.decisions import apply_decisions
from starloom.llm.documents import read_table, row_key, materialize
from starloom.session import create_local_dataframe
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import as_multiset, explain_plan, session_settings


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_row_multiplicity_equals_sum_of_repeat_counts(spark, broadcast_bytes):
    duplicates = [(size, "twin") for size in range(1, 12) for _ in range(size)] + [
        (None, "crowd")
    ] * 101
    docs = materialize(documents(spark, edge_case_rows() + duplicates), "docs")
    keyed_rows = docs.select(row_key(docs), F.struct("*")).collect()
    repeat_counts = [(None, 0, 1, 1, 3)[i % 5] for i in range(len(keyed_rows))]
    expected = Counter(
        tuple(row)
        for (_, row), count in zip(keyed_rows, repeat_counts)
        for _ in range(count or 0)
    )

    decision_rows = [
        (key.asDict(), count) for (key, _), count in zip(keyed_rows, repeat_counts)
    ]
    decisions = create_local_dataframe(
        spark, decision_rows, "row_key struct<doc_id: long, row_hash: long>, times int"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        result = apply_decisions(docs, decisions, F.col("times"))
        assert result.dtypes == docs.dtypes and as_multiset(result) == expected


def drop_every_tenth_doc(docs):
    return apply_decisions(
        docs, docs.select(row_key(docs)), F.col("row_key.doc_id") % 10 > 0
    )


def test_broadcast_join_does_not_shuffle_text(spark, sample_dir):
    plan = explain_plan(
        drop_every_tenth_doc(read_table(spark, sample_dir, "documents"))
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_non_broadcast_join_shuffles_text_once(spark, sample_dir, cluster_like):
    assert (
        explain_plan(
            drop_every_tenth_doc(read_table(spark, sample_dir, "documents"))
        ).count("Exchange")
        == 2
    )


@pytest.mark.parametrize("copies", [1_900, 2_000, 5_900])
def test_hot_key_rows_stay_distributed_across_partitions(spark, cluster_like, copies):
    rows = [
        (-1, "alike") if n % 3 == 0 else (n, generate_text(n, 5)) for n in range(6_000)
    ]
    docs = materialize(documents(spark, rows, partitions=16), "docs")
    keys = docs.select(row_key(docs)).orderBy("row_key.doc_id").collect()
    repeat_counts = [copies // 2_000 + (i < copies % 2_000) for i in range(2_000)] + [
        1
    ] * 4_000
    decision_rows = [
        (key.asDict(), count) for (key,), count in zip(keys, repeat_counts)
    ]
    decisions = create_local_dataframe(
        spark, decision_rows, "row_key struct<doc_id: long, row_hash: long>, times int"
    )

    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "4m",
    }
    with session_settings(spark, settings):
        result = (
            apply_decisions(docs, decisions, F.col("times"))
            .select("doc_id", F.spark_partition_id())
            .collect()
        )
    copies_per_partition = Counter(
        partition_id for doc_id, partition_id in result if doc_id == -1
    )
    assert len(result) == 4_000 + copies and copies_per_partition.total() == copies
    assert max(copies_per_partition.values()) < copies / 3


def test_empty_input(spark):
    docs = documents(spark, [])
    assert apply_decisions(docs, docs.select(row_key(docs)), F.lit(True)).count() == 0
