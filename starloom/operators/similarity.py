"""Exact similarity join for strings at edit distance 1, without an all-pairs comparison within each block.

Two distinct strings are one edit apart if and only if deleting a character from one gives the other, or deleting the
same position from both makes them equal (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries",
2007). An equi-join on those deletions therefore finds the pairs with few extra candidates, regardless of block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.skew import find_hot_keys
from starloom.scratch import pin
from starloom.session import shuffle_partitions

# Approximate number of rows per salt bucket (`lane`) when joining rows that share the same text.
BUCKET_SIZE = 1_000


def find_spelling_variants(spellings: DataFrame) -> DataFrame:
    """Return the pairs `id_a` < `id_b` at edit distance 1 within each block.

    `spellings` has one row per (`block`, `text`), with an `id`. Each deletion is represented only by two hashes, so
    neither runtime nor data size is quadratic in string length. Few strings share a deletion: at most one for each
    way of inserting a character into it.
    """
    deleted_pos = F.col("gap")
    hash_window = Window.partitionBy("hash")
    deletion_keys = ["block", "hash", "second_hash"]
    candidates = (
        _deletion_hashes(spellings)
        .withColumn(
            "is_shared", F.min("id").over(hash_window) < F.max("id").over(hash_window)
        )
        .filter("is_shared")
        .select(*deletion_keys, "gap", "id")
    )
    candidates = pin(candidates, "deletions")
    right = candidates.withColumnRenamed("id", "other")
    substitutions = candidates.join(right, [*deletion_keys, "gap"])
    insertions = candidates.filter(deleted_pos == 0).join(
        right.drop("gap"), deletion_keys
    )
    return (
        substitutions.unionByName(insertions)
        .filter("id <> other")
        .select(
            "block",
            F.least("id", "other").alias("id_a"),
            F.greatest("id", "other").alias("id_b"),
        )
        .distinct()
    )


def _deletion_hashes(spellings: DataFrame) -> DataFrame:
    """Compute two hashes of each string with the character at position `gap` deleted; `gap` 0 is the full string.

    A string's hash is the XOR of one hash per (character, position). A deletion leaves the prefix in place and shifts
    the suffix by one position, so two cumulative XORs give the hashes of all deletions.
    """
    pos = F.col("gap")
    text_window = Window.partitionBy("block", "id").orderBy("gap")
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_deletion(seed: int) -> Column:
        char_hash, shifted_hash = (
            F.xxhash64(F.lit(seed), "block", "character", index)
            for index in (pos, pos - 1)
        )
        prefix_hash = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
        suffix_hash = (
            F.bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
        )
        return F.when(pos == 0, F.bit_xor(char_hash).over(full_window)).otherwise(
            prefix_hash.bitwiseXOR(suffix_hash)
        )

    characters = F.array_prepend(F.regexp_extract_all("text", F.lit("(?s)."), 0), "")
    partitioned_df = spellings.repartition("block", "id")
    exploded_df = partitioned_df.select(
        "block", "id", F.posexplode(characters).alias("gap", "character")
    )
    return exploded_df.withColumns(
        {"hash": hash_deletion(0), "second_hash": hash_deletion(1)}
    )


def pairs_within_one_edit(df: DataFrame, lane_size: int = BUCKET_SIZE) -> DataFrame:
    """Return the pairs `id_a` < `id_b` within each block whose edit `distance` is 0 or 1.

    `df` has distinct (`block`, `text`, `id`) rows, with one text per ID and block, and should be pinned. Each spelling
    is matched once, regardless of how many IDs share it. Matches are then expanded to ID pairs with a salted join, so
    a frequent spelling is spread across tasks.
    """
    spellings = pin(
        df.groupBy("block", "text").agg(
            F.min("id").alias("id"), F.count("*").alias("size")
        ),
        "spellings",
    )
    exact_matches = spellings.filter("size > 1").select("block", "id", "id")
    matches = (
        find_spelling_variants(spellings)
        .union(exact_matches)
        .toDF("block", "first", "second")
    )

    # Add both strings to each match, plus a salt count based on the frequency of the first spelling.
    num_salts = F.ceil(F.col("size") / lane_size)
    first_df = spellings.select("block", "id", "text", num_salts).toDF(
        "block", "first", "first_text", "lanes"
    )
    second_df = spellings.select("block", "id", "text").toDF(
        "block", "second", "second_text"
    )
    matches = pin(
        matches.join(first_df, ["block", "first"]).join(second_df, ["block", "second"]),
        "matches",
    )

    records = df.select(F.to_json(F.struct("block", "text")).alias("spelling"), "id")
    hot = find_hot_keys(records, "spelling")

    def expand_to_ids(text_col: str, output_col: str) -> DataFrame:
        lookup = matches.withColumn(
            "spelling", F.to_json(F.struct("block", F.col(text_col).alias("text")))
        )
        joined = lookup_join(
            records,
            lookup,
            "spelling",
            "spelling",
            ["block", "first", "second", "lanes"],
            hot=hot,
        )
        return joined.filter(F.isnotnull("lanes")).withColumnRenamed("id", output_col)

    join_keys = ["block", "first", "second", "lane"]
    row_salt = F.pmod(F.xxhash64("one"), "lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    left = expand_to_ids("first_text", "one")
    right = expand_to_ids("second_text", "other")
    return (
        left.withColumn("lane", row_salt)
        # Set the partition count explicitly, because AQE would coalesce partitions with few but expensive rows.
        .repartition(shuffle_partitions(df.sparkSession), *join_keys)
        .join(right.withColumn("lane", all_salts), join_keys)
        .filter("first <> second OR one < other")
        .select(
            "block",
            F.least("one", "other").alias("id_a"),
            F.greatest("one", "other").alias("id_b"),
            (F.col("first") != F.col("second")).cast("int").alias("distance"),
        )
    )
