"""Apply an operator's decisions to drop or replicate documents, shuffling as little text as possible.

Most documents are unaffected, so only the changes are joined to the corpus. If the changes are small enough to
broadcast, no text is shuffled. If only their key hashes can be broadcast, only the affected text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import row_key, materialize
from starloom.operators.joins import lookup_join
from starloom.operators.skew import find_hot_keys, is_broadcastable
from starloom.scratch import release
from starloom.session import broadcast_threshold, shuffle_partitions

# Maximum number of hashes to broadcast, and maximum fraction of changed rows for which a second scan is worthwhile.
_MOST_HASHES, _MOST_SHARE = 2_000_000, 0.25


def apply_decisions(
    docs: DataFrame, decisions: DataFrame, num_copies: Column
) -> DataFrame:
    """Return each row of `docs` unchanged, `num_copies` times. True counts as 1; false and null count as 0.

    `decisions` has one row, with its `row_key`, for every row of `docs`. Identical rows are indistinguishable, so their
    total copy count is split evenly among them regardless of partitioning, and the remainder is copied from one row.
    """
    key = F.col("row_key").cast("string").alias("key")
    copies = materialize(
        decisions.select(
            "row_key", F.zeroifnull(num_copies.cast("long")).alias("times")
        ),
        "decisions",
    )
    counts = copies.groupBy("row_key").agg(
        F.count("*").alias("present"), F.sum("times").alias("wanted")
    )
    changes = materialize(counts.filter("wanted != present"), "changes").select(
        key,
        F.expr("wanted div present").alias("each"),
        F.expr("wanted % present").alias("left_over"),
    )
    hot_keys = find_hot_keys(copies.select(key), "key")
    can_prefilter = broadcast_threshold(
        docs.sparkSession
    ) >= 0 and not is_broadcastable(changes)
    use_prefilter = can_prefilter and changes.count() <= min(
        _MOST_HASHES, _MOST_SHARE * copies.count()
    )
    release(copies)

    keyed_docs = docs.select(row_key(docs), F.struct("*").alias("row")).select(
        key, "row"
    )
    changed_hashes = F.broadcast(changes.select(F.xxhash64("key").alias("hash")))
    hash_matches = F.xxhash64("key") == F.col("hash")
    affected = (
        keyed_docs.join(changed_hashes, hash_matches, "left_semi")
        if use_prefilter
        else keyed_docs
    )
    joined = lookup_join(
        affected,
        changes,
        "key",
        "key",
        ["each", "left_over"],
        hot=hot_keys,
        spread_by=[],
    )
    base_copies = _repeat_rows(joined, F.coalesce("each", F.lit(1)))
    if use_prefilter:
        base_copies = base_copies.union(
            keyed_docs.join(changed_hashes, hash_matches, "left_anti").select("row.*")
        )
    if changes.filter("left_over > 0").isEmpty():
        return base_copies
    return base_copies.union(
        _expand_remaining_copies(joined.filter("left_over > 0").dropDuplicates(["key"]))
    )


def _expand_remaining_copies(distinct_df: DataFrame) -> DataFrame:
    """Generate each row's n remaining copies in repartitioned chunks of about sqrt(n), to avoid task skew."""
    num_copies = F.col("left_over")
    chunk_size = F.ceil(F.sqrt(num_copies))
    chunks = distinct_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), num_copies - 1, chunk_size))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(distinct_df.sparkSession), "key", "first"
    )
    return _repeat_rows(repartitioned, F.least(chunk_size, num_copies - F.col("first")))


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    return df.select(
        "row", F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
    ).select("row.*")
