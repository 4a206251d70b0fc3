"""Sort-based exact deduplication of document text, using only DataFrame functions.

Texts are range-partitioned on sampled splitters, Spark's external sort makes duplicates adjacent, and each text is
compared in full with the previous one. Equality is never decided by a hash, and the texts are shuffled only once.

Splitters must be short, so rows are sorted by leading bytes, then by hash, and only then by the full text. A splitter
can also fall between copies of the same text, which spreads a large duplicate group over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.decisions import apply_decisions
from starloom.llm.documents import row_key, materialize, text_or_empty
from starloom.llm.ranges import with_range

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_SORT_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
_SPLITTER_BYTES = 16


def duplicate_groups(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser | None = None,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `row_key`, `doc_id`, `keep_id` (the group's retained id), `group_size` and `kept` for every row.

    Texts are duplicates if they are byte-identical after `normalise`. `keep` selects whether the smallest or largest id
    is retained. `carry` maps names to extra expressions to pass through; other columns are ignored.

    Null text equals empty text. A row with a null id is retained only if all ids in its group are null. Exactly one row
    per group is `kept`, even with duplicate rows or ids. Empty input returns an empty result.
    """
    carry = carry or {}
    content = (normalise(text_or_empty()) if normalise else text_or_empty()).cast(
        "binary"
    )
    passthrough = F.struct(
        "doc_id", *[value.alias(name) for name, value in carry.items()]
    )
    texts = docs.select(
        row_key(docs), passthrough.alias("carried"), content.alias("content")
    )
    runs = materialize(_find_duplicate_runs(texts, _SORT_ORDERS[keep]), "equal-texts")

    # Safe to broadcast: each range has at most two boundary runs, barring hash collisions.
    joined = runs.join(
        F.broadcast(_merge_boundary_runs(runs, _SORT_ORDERS[keep])),
        ["range", "run"],
        "left",
    )
    return joined.select(
        "row_key",
        "carried.doc_id",
        F.coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.size", "size").alias("group_size"),
        (F.col("leads") & F.coalesce("whole.leads", F.lit(True))).alias("kept"),
        *[F.col("carried")[name].alias(name) for name in carry],
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser | None = None,
) -> DataFrame:
    """Return the rows retained by `duplicate_groups`, with all columns unchanged."""
    return apply_decisions(docs, duplicate_groups(docs, keep, normalise), F.col("kept"))


def _find_duplicate_runs(
    texts: DataFrame, sort_order: Callable[[str], Column]
) -> DataFrame:
    """Find runs of equal texts in each range. Only runs that may cross a range boundary keep their text, as `edge`."""
    sort_key = F.struct(
        F.substring("content", 1, _SPLITTER_BYTES).alias("head"),
        F.xxhash64("content").alias("hash"),
    )
    salt = F.xxhash64("row_key.doc_id", F.spark_partition_id()).alias("spread")
    ranged, num_ranges = with_range(
        texts.withColumn("mark", sort_key), F.struct("mark", salt)
    )

    sorted_window = Window.partitionBy("range").orderBy(
        "mark", "content", sort_order("row_key.doc_id"), "row_key"
    )
    full_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(sorted_window))
    is_boundary = F.col("mark").isin(
        F.first("mark").over(full_window), F.last("mark").over(full_window)
    )
    flagged = ranged.repartitionById(num_ranges, "range").select(
        "range",
        "row_key",
        "carried",
        F.row_number().over(sorted_window).alias("place"),
        is_run_start.alias("leads"),
        F.when(is_run_start & is_boundary, F.col("content")).alias("edge"),
    )

    runs = flagged.withColumn(
        "run", F.count_if("leads").over(Window.partitionBy("range").orderBy("place"))
    )
    run_window = Window.partitionBy("range", "run")
    keep_id = F.max(F.when(F.col("leads"), F.col("row_key.doc_id")))
    return runs.withColumns(
        {"size": F.count("*").over(run_window), "keep_id": keep_id.over(run_window)}
    ).drop("place")


def _merge_boundary_runs(
    runs: DataFrame, sort_order: Callable[[str], Column]
) -> DataFrame:
    text_window = Window.partitionBy("edge").orderBy(
        sort_order("keep_id"), "row_key", "range"
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_group = F.struct(
        F.first("keep_id").over(full_window).alias("keep_id"),
        F.sum("size").over(full_window).alias("size"),
        (F.row_number().over(text_window) == 1).alias("leads"),
    )
    return runs.filter(F.isnotnull("edge")).select(
        "range", "run", merged_group.alias("whole")
    )
