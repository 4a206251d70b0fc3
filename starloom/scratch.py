"""Scratch tables on shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import SharedPath

# Per-process subdirectory of the checkpoint directory, deleted on exit.
_APP_SCRATCH_FOLDER = f"starloom-{uuid.uuid4().hex}"
# Storage path of each pinned DataFrame that is still in use.
_PINNED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Paths to delete when this thread's innermost `temporary_pins` block exits.
_TEMPORARY_PINS: ContextVar[set[str]] = ContextVar("temporary_pins")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's checkpoint directory. It is deleted when the application exits."""
    scratch_dir = SharedPath(spark, _checkpoint_folder(spark)) / _APP_SCRATCH_FOLDER
    if not scratch_dir.exists():
        scratch_dir.make_folder()
        scratch_dir.remove_at_exit()
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def is_scratch(location: str) -> bool:
    """Return whether a path, or a string containing one, refers to this application's scratch directory."""
    return _APP_SCRATCH_FOLDER in location


def pin(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` to a scratch table and return a DataFrame that reads it.

    Downstream steps all see the same rows, benefit from column pruning, and are planned with the table's actual
    size, which Spark uses to decide whether to broadcast.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    pinned_df = spark.read.schema(df.schema).parquet(path)
    _PINNED[pinned_df] = path
    _TEMPORARY_PINS.get(set()).add(path)
    return pinned_df


def is_pinned(df: DataFrame) -> bool:
    """Return whether `df` is the same DataFrame object that `pin` returned."""
    return df in _PINNED


def release(*pinned_dfs: DataFrame) -> None:
    """Delete the scratch tables behind pinned DataFrames. Call only once nothing will read them again."""
    for df in pinned_dfs:
        SharedPath(df.sparkSession, _PINNED.pop(df)).remove()


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that this thread pinned within the block.

    Yields a function that retains a pinned DataFrame by moving it to the enclosing scope.
    """
    outer_paths = _TEMPORARY_PINS.get(set())
    paths = set()

    def retain(pinned_df: DataFrame) -> DataFrame:
        paths.remove(_PINNED[pinned_df])
        outer_paths.add(_PINNED[pinned_df])
        return pinned_df

    token = _TEMPORARY_PINS.set(paths)
    try:
        yield retain
    finally:
        _TEMPORARY_PINS.reset(token)
        for path in paths:
            SharedPath(spark, path).remove()


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()
