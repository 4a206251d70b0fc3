"""Shared helpers for the corpus operators: row keys, text tokenisation and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.scratch import pin

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it in a loop over an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(docs: DataFrame) -> Column:
    """Build the join key between decisions and documents: a struct of `doc_id` and a hash of the whole row.

    Unlike `doc_id` alone, it is null-safe in joins and distinguishes different rows with the same id.
    """
    other_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    row_hash = F.xxhash64("text", F.to_json(F.struct(F.isnull("text"), *other_columns)))
    # Match the key's type after it is stored. Otherwise a join would add a cast and an extra shuffle.
    stored_type = (
        StructType()
        .add("doc_id", docs.schema["doc_id"].dataType)
        .add("row_hash", "long")
    )
    return F.struct("doc_id", row_hash).cast(stored_type).alias("row_key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `row_key` and `text`, with null text replaced by an empty string."""
    return docs.select(row_key(docs), text_or_empty().alias("text"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Pin `df` and have Spark delete its shuffle files immediately instead of waiting for garbage collection.

    A multi-step operator then only needs disk space for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return pin(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
