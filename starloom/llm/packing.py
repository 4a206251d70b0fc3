"""Pack document pieces into training sequences using best-fit bin packing, without splitting them further.

Groups of bounded size are packed in parallel, and nearly full bins are finalized. Underfilled bins from several groups
are merged and repacked as the items of the next level, as in a tree reduction.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import materialize


def pack(
    pieces: DataFrame,
    capacity: int,
    group_items: int = 100_000,
    fan_in: int = 8,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence. Pieces are contiguous from offset 0.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. Each task packs at most about `group_items`
    items. A bin is final once its fill ratio reaches `fill_threshold`. Each level reduces the group count by a factor
    of up to `fan_in`, stopping at one group or when the underfilled bins no longer fit into fewer groups.

    Duplicate rows are packed separately, and ties in length are broken by input order. Existing `sequence_id` and
    `offset` columns are replaced, and all others pass through unchanged. Empty input returns an empty DataFrame.
    """
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
    )
    indexed = materialize(indexed, "pieces")
    items = indexed.select("item", F.col("row.length").cast("long").alias("length"))
    item_count, valid_count = items.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < item_count:
        raise ValueError(
            f"{item_count - valid_count} pieces don't have a length from 1 to {capacity}"
        )

    n_groups = max(-(-item_count // group_items), 1)
    levels = []
    while True:
        levels.append(materialize(_pack_groups(items, n_groups, capacity), "bins"))
        is_underfilled = (F.col("item") == F.col("bin")) & (
            F.col("fill") < fill_threshold * capacity
        )
        items = (
            levels[-1]
            .filter(is_underfilled)
            .select("item", F.col("fill").alias("length"))
        )
        next_n_groups = (
            n_groups
            if n_groups == 1
            else max(-(-n_groups // fan_in), -(-items.count() // group_items))
        )
        if next_n_groups >= n_groups:
            break
        n_groups = next_n_groups

    assignments = levels.pop()
    for level in reversed(levels):
        assignments = _compose_packings(level, assignments)
    cols = [
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return indexed.join(assignments, "item").select(
        *cols, F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths` in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    columns = {
        "ids": ids,
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
    }
    return sequences.withColumns(columns).drop("pieces")


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can hold it. Return each item's bin id and offset.

    A bin's id is the index of its first item.
    """
    bins, offsets = [], []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while at least one bin has a remaining capacity of exactly r.
    free_space_mask = 0
    for index, length in enumerate(lengths):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, index
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _pack_groups(items: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    """Hash-partition the items into groups and pack each group independently.

    Returns each `item` with its `bin` (identified by the bin's first item), its `offset`, and the bin's `fill`.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        bin_sizes = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": bin_sizes[bins],
            }
        )

    bucketed = items.withColumn(
        "group",
        F.pmod(F.xxhash64("item", F.lit(n_groups)), F.lit(n_groups)).cast("int"),
    )
    grouped = bucketed.repartitionById(n_groups, "group").groupBy("group")
    return grouped.applyInArrow(
        pack_group, "item long, bin long, offset long, fill long"
    )


def _compose_packings(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of each item in `inner`, whose bins may be repacked as items of `outer`."""
    bin_mapping = outer.select(
        F.col("item").alias("bin"),
        F.col("bin").alias("into"),
        F.col("offset").alias("shift"),
    )
    return inner.join(bin_mapping, "bin", "left").select(
        "item",
        F.coalesce("into", "bin").alias("bin"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )
