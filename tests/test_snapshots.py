"""Multi-table commits are atomic, and committed data is never deleted."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.scratch import is_scratch, pin, scratch_path
from starloom.session import create_local_dataframe
from starloom.sources.snapshots import TableSet
from tests.support import as_multiset, day

JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")


def data_files(store):
    """Return the store's Parquet files, excluding _temporary, where a cancelled task may still be closing one."""
    return {
        file
        for file in Path(store.root).rglob("*.parquet")
        if "_temporary" not in file.parts
    }


def test_failed_transaction_rolls_back_and_removes_its_files(spark, store):
    store.replace({"a": spark.range(1), "b": spark.range(2)})
    files_before = data_files(store)
    with pytest.raises(PySparkException, match="broken"):
        store.replace(
            {
                "a": spark.range(5),
                "b": spark.range(5).filter(F.raise_error("broken").isNull()),
            }
        )
    reopened_store = TableSet(spark, store.root)
    assert (reopened_store.read("a").count(), reopened_store.read("b").count()) == (
        1,
        2,
    )
    assert data_files(store) == files_before


def test_failed_table_write_cancels_concurrent_writes(spark, store):
    long_running_df = spark.range(0, 2**62, 1, 1).filter("xxhash64(id) = 0")
    with pytest.raises(PySparkException, match="broken"):
        store.replace(
            {
                "a": long_running_df,
                "b": spark.range(5).filter(F.raise_error("broken").isNull()),
            }
        )


def test_readers_keep_their_snapshot_and_see_only_committed_changes(spark, store):
    store.replace({"a": spark.range(1)})
    reader = TableSet(spark, store.root)
    snapshot_df = store.read("a")
    with store.change() as txn:
        txn.append("a", spark.range(2))
        assert (txn.read("a").count(), reader.read("a").count()) == (3, 1)
    assert (
        reader.read("a").count(),
        snapshot_df.count(),
        reader.at(1).read("a").count(),
    ) == (3, 1, 1)


def test_commit_fails_on_concurrent_write_conflict(spark, store):
    with pytest.raises(FileExistsError), store.change() as stale_txn:
        stale_txn.replace("a", spark.range(1))
        TableSet(spark, store.root).replace({"a": spark.range(2)})
    assert store.read("a").count() == 2


def test_replace_partitions_preserves_files_of_other_partitions(spark, store):
    def create_df(*rows):
        return create_local_dataframe(spark, rows, "month date, n int")

    with store.change() as txn:
        txn.replace(
            "t", create_df((JANUARY, 1), (FEBRUARY, 2), (None, 3)), partition_by="month"
        )
    january_files = store.current().read("t", [JANUARY]).inputFiles()
    with store.change() as txn:
        txn.replace_partitions("t", create_df((None, 4)), [FEBRUARY, None])

    assert as_multiset(store.read("t")) == as_multiset([(JANUARY, 1), (None, 4)])
    assert set(january_files) < set(store.read("t").inputFiles())
    assert len(store.superseded_folders(keep_versions=1)) == 2
    assert store.superseded_folders(keep_versions=2) == []


def test_append_rejects_schema_mismatch(spark, store):
    store.replace({"a": spark.range(1)})
    with pytest.raises(ValueError, match="has the columns"), store.change() as txn:
        txn.append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_compaction_preserves_rows_and_commit_metadata(spark, store):
    for _ in range(3):
        with store.change() as txn:
            txn.append("a", spark.range(4))
            txn.notes["batch_id"] = txn.version
    rows_before = as_multiset(store.read("a"))
    store.compact("a")
    assert (as_multiset(store.read("a")), len(store.read("a").inputFiles())) == (
        rows_before,
        1,
    )
    assert store.current().notes == {"batch_id": 3}


def test_compaction_skips_unfragmented_partitions(spark, store):
    with store.change() as txn:
        txn.replace(
            "t",
            create_local_dataframe(
                spark, [(1, JANUARY), (2, None)], "n int, month date"
            ),
            partition_by="month",
        )
        txn.append("t", create_local_dataframe(spark, [(3, None)], "n int, month date"))
    (january_file,) = store.current().read("t", [JANUARY]).inputFiles()
    store.compact("t")
    assert as_multiset(store.read("t")) == as_multiset(
        [(1, JANUARY), (2, None), (3, None)]
    )
    assert (
        len(store.read("t").inputFiles()) == 2
        and january_file in store.read("t").inputFiles()
    )


def test_pin_materializes_stable_rows_under_checkpoint_dir(spark, tmp_path):
    materialized_df = pin(spark.range(10).select(F.expr("uuid()").alias("id")), "test")
    assert as_multiset(materialized_df) == as_multiset(materialized_df.select("*"))
    assert all(
        is_scratch(file) for file in materialized_df.inputFiles()
    ) and not is_scratch(str(tmp_path))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "test").startswith(checkpoint_dir)
