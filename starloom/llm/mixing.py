"""Interleave sources into one stream that matches their target proportions, both overall and in any long window.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and split into blocks of
equal word count. Slot i of the stream maps to the point i / phi modulo 1, where phi is the golden ratio, and the
cumulative weights map that point to a source. The n-th slot assigned to a source holds its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decisions import apply_decisions
from starloom.llm.documents import WORD_PATTERN, row_key, materialize, text_or_empty
from starloom.llm.ranges import bisect, long_array, prefix_sums
from starloom.scratch import release
from starloom.session import create_local_dataframe

Source = str | None

# Source weights are assigned manually. Exceeding this limit is an error, which bounds the rows collected to the driver.
MOST_SOURCES = 100_000


@dataclass(frozen=True)
class Mix:
    """The plan for a mixed stream.

    `documents` has one row per input row: a unique `position`, `row_key`, `doc_id`, `source`, its `size` in words, and
    its source's `source_size` and `target`. `pieces` describes the stream: each row places `length` words of the
    document at `position`, beginning at word `start`, at `offset` in `slot`. `epoch` numbers the pass over the source.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with a `taken` column counting the words sampled from each, including repeats."""
        words_taken_df = self.pieces.groupBy("position").agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(words_taken_df, "position", "left").fillna(
            0, ["taken"]
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of the original `docs` unchanged, once per epoch that samples at least half of its words.

        Only the last document of each source can be partially sampled.
        """
        return apply_decisions(
            docs, self.usage(), F.round(F.try_divide("taken", "size"))
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a stream of `share` times the word count of `docs`, allocated across `source` values by `weights`.

    Each source is used for at most `max_epochs` epochs (see `capped_targets`) and contributes its target rounded to a
    whole number of words. The plan depends only on the input rows and `seed`.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null and empty texts have
    size 0 and are never sampled. Rows with null ids and duplicate rows count as separate documents. Empty input
    produces an empty mix.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes_df = materialize(
        docs.select(
            row_key(docs), F.col("source").cast("string"), word_count.alias("size")
        ),
        "sizes",
    )
    sizes = dict(
        _collect_bounded(
            sizes_df.groupBy("source").agg(F.sum("size")).orderBy("source")
        )
    )
    targets = capped_targets(
        sizes, weights, Fraction(share) * sum(sizes.values()), max_epochs
    )
    quotas = [round(targets[source]) for source in sizes]

    offsets = accumulate(sizes.values(), initial=0)
    plan_df = create_local_dataframe(
        docs.sparkSession,
        zip(
            sizes,
            range(len(sizes)),
            sizes.values(),
            offsets,
            [float(targets[source]) for source in sizes],
            quotas,
        ),
        "source string, source_no int, source_size long, source_start long, target double, quota long",
    )
    sort_keys = [F.col("source"), F.xxhash64("row_key", F.lit(seed))]
    shuffled_df, _ = prefix_sums(
        sizes_df, sort_keys, {"words": F.col("size"), "rows": F.lit(1)}
    )
    release(sizes_df)
    layout_df = shuffled_df.join(
        F.broadcast(plan_df), F.col("row.source").eqNullSafe(plan_df["source"])
    ).select(
        F.col("before.rows").alias("position"),
        "row.row_key",
        "row.row_key.doc_id",
        "row.size",
        (F.col("before.words") - F.col("source_start")).alias("first_word"),
        *plan_df.columns,
    )
    layout_df = materialize(layout_df, "shuffled-sources")

    schedule_df = build_schedule(
        docs.sparkSession, [-(-quota // block_words) for quota in quotas]
    )
    pieces_df = _split_into_blocks(layout_df, max_epochs, block_words).join(
        schedule_df, ["source_no", "block"]
    )
    return Mix(
        layout_df.select(
            "position", "row_key", "doc_id", "source", "size", "source_size", "target"
        ),
        pieces_df.select(
            "slot", "offset", "source", "position", "doc_id", "epoch", "start", "length"
        ),
    )


def list_sources(docs: DataFrame) -> list[Source]:
    """Return the distinct `source` values sorted by code point, with null last."""
    sources_df = docs.select(F.col("source").cast("string")).distinct()
    return [
        source
        for (source,) in _collect_bounded(
            sources_df.orderBy(F.asc_nulls_last("source"))
        )
    ]


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    word_budget: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate `word_budget` by weight, cap each source at `max_epochs` times its size, and redistribute the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights can't be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    # Process sources in the order they reach their cap, so any excess is redistributed across all remaining sources.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            word_budget * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        word_budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def build_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign a `source_no` and `block` to each `slot`, giving source n exactly `block_counts[n]` slots.

    The golden ratio is approximated by a fraction whose denominator is the number of slots. The points then hit each
    multiple of the slot width exactly once, so even the smallest source is scheduled.
    """
    num_slots = sum(block_counts)
    offsets = long_array(accumulate(block_counts, initial=0))
    point = (
        F.col("id").cast("decimal(19, 0)")
        * _golden_stride(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    source_no = bisect(offsets, len(block_counts) + 1, point) - 1
    slots_df = spark.range(num_slots).select(
        F.col("id").alias("slot"), source_no.alias("source_no")
    )
    ranked_df, _ = prefix_sums(
        slots_df, [F.col("source_no"), F.col("slot")], {"slots": F.lit(1)}
    )
    return ranked_df.select(
        "row.*",
        (F.col("before.slots") - offsets[F.col("row.source_no")]).alias("block"),
    )


def _golden_stride(slots: int) -> int:
    """Return a stride near `slots` / phi that is coprime with `slots`, so it visits every slot.

    Minimizing the sum of the continued fraction terms keeps the points evenly distributed.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(ideal_stride - 64, 1), ideal_stride + 65)
    return min(
        (stride for stride in candidates if math.gcd(stride, slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _split_into_blocks(
    layout_df: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    def get_block_index(word_offset: Column) -> Column:
        return F.call_function("div", word_offset, F.lit(block_words))

    start = F.col("epoch") * F.col("source_size") + F.col("first_word")
    end = F.least(start + F.col("size"), "quota")
    epochs_df = layout_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    ).filter(start < end)
    pieces_df = epochs_df.withColumn(
        "block", F.explode(F.sequence(get_block_index(start), get_block_index(end - 1)))
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    piece_end = F.least(end, block_start + block_words)
    return pieces_df.withColumns(
        {
            "offset": piece_start - block_start,
            "start": piece_start - start,
            "length": piece_end - piece_start,
        }
    )


def _collect_bounded(per_source_df: DataFrame) -> list:
    rows = per_source_df.take(MOST_SOURCES + 1)
    if len(rows) > MOST_SOURCES:
        raise ValueError(f"More than {MOST_SOURCES} sources; group them before mixing")
    return rows
