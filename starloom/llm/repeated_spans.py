"""Exact substring deduplication: remove every long byte sequence that occurs more than once, using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, but only suffixes with a long common prefix need to be
colocated. Texts are therefore split into segments (see the `stretches` module) and partitioned by anchor. Each task
sorts the suffixes of its segments and marks adjacent ones with a long enough common prefix as duplicates.

Three optimizations reduce data volume and skew without changing the result. Segments whose anchor occurs only once
are filtered out. Identical segments are deduplicated by 128-bit digest and sorted once, with their occurrence count.
Segments of a hot anchor, one with too much data for a single task, are split again using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.batches import Batches, blocks, byte_view, run_offsets
from starloom.llm.documents import keyed_texts, materialize
from starloom.llm.stretches import Segments, find_segments
from starloom.llm.suffix_array import common_prefix_lengths, suffix_array
from starloom.operators.joins import lookup_join
from starloom.scratch import release, temporary_pins

_SEGMENT_FIELDS = (
    "copies long, start int, windows int, anchor long, echoes boolean, digest binary"
)
_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
# Target bytes per suffix sort, excluding the last anchor's segments.
_SORT_BYTES = 1 << 17


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, anchor_limit: int = 1 << 19
) -> DataFrame:
    """Return `doc_id`, the UTF-8 size `n_bytes`, the removed `spans` and the remaining bytes `kept` for each row.

    A byte is removed if it is part of a `min_bytes`-long substring that also starts at another position, in any
    document including its own. All occurrences are removed, and matches never cross document boundaries. `spans` lists
    the maximal removed ranges in ascending order, as `start` and exclusive `stop`. A span can end mid-character, so
    `kept` may not be valid UTF-8. `anchor_limit` caps the bytes per anchor that a task may have to sort at once.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate rows count as repeats
    of each other. Ids may be null or non-unique. Other columns are ignored. Empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    texts = keyed_texts(docs.select(F.col("doc_id").cast("long"), "text")).select(
        F.col("row_key").alias("key"),
        F.col("text").cast("binary").alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    anchor_lengths = sorted(
        {-(-min_bytes // 3), min_bytes - min_bytes // 16, min_bytes}
    )
    with temporary_pins(docs.sparkSession) as retain:
        runs = retain(
            materialize(
                _merge_runs_per_text(
                    _find_repeated_windows(
                        texts, min_bytes, anchor_lengths, anchor_limit
                    )
                ),
                "repeats",
            )
        )

    def remove_repeats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "data"):
            spans = [
                _merge_runs_into_spans(text_runs or [], min_bytes)
                for text_runs in block["runs"].to_pylist()
            ]
            raw_texts = block["data"].to_pylist()
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pa.array(map(len, raw_texts), pa.int64()),
                    "spans": pa.array(spans, pa.list_(_SPAN)),
                    "kept": pa.array(map(_remove_spans, raw_texts, spans), pa.binary()),
                }
            )

    texts_with_runs = texts.join(runs, "key", "left").select(
        "key.doc_id", "data", "runs"
    )
    return texts_with_runs.mapInArrow(
        remove_repeats,
        "doc_id long, n_bytes long, spans array<struct<start: int, stop: int>>, kept binary",
    )


def _find_repeated_windows(
    texts: DataFrame, width: int, anchor_lengths: Sequence[int], anchor_limit: int
) -> DataFrame:
    """Return runs of repeated windows as `key`, `start` and a `windows` count. Each text counts `copies` times."""
    positions = _find_shared_anchor_positions(texts, width, anchor_lengths[0])
    segments = materialize(_deduplicate_segments(positions, texts, width), "stretches")
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.col("windows") + width).alias("crowd")
    )
    hot_anchors = materialize(
        anchor_sizes.filter(F.col("crowd") > anchor_limit), "crowded-anchors"
    )

    # An anchor as long as the window has at most one segment of each length, so the last level needs no splitting.
    if len(anchor_lengths) == 1 or hot_anchors.isEmpty():
        repeats = _sort_suffixes(segments, width)
    else:
        flagged = materialize(
            lookup_join(segments, hot_anchors, "anchor", "anchor", ["crowd"]),
            "stretches",
        )
        release(segments)
        hot_segments = flagged.filter(F.isnotnull("crowd")).select(
            "key", "data", "copies"
        )
        repeats = _sort_suffixes(flagged.filter(F.isnull("crowd")), width)
        repeats = repeats.unionByName(
            _find_repeated_windows(
                hot_segments, width, anchor_lengths[1:], anchor_limit
            )
        )

    runs = materialize(_merge_runs_per_text(repeats), "repeats-in-stretches")
    positions_with_runs = lookup_join(
        positions.select("key", F.col("start").alias("shift"), "digest"),
        runs,
        "digest",
        "key",
        ["runs"],
    )
    exploded_runs = positions_with_runs.select("key", "shift", F.inline("runs"))
    return exploded_runs.select(
        "key", (F.col("shift") + F.col("start")).alias("start"), "windows"
    )


def _merge_runs_per_text(runs: DataFrame) -> DataFrame:
    """Sort each text's runs and merge adjacent ones, so a repeat is a single run regardless of segmentation.

    A text has fewer runs than bytes, so the collected list is at most on the order of the text's own size.
    """
    interval = F.struct("start", (F.col("start") + F.col("windows")).alias("stop"))
    intervals_by_text = runs.groupBy("key").agg(
        F.sort_array(F.collect_list(interval)).alias("pieces")
    )

    def has_gap_after(index: Column) -> Column:
        return F.coalesce(
            F.get("pieces", index)["stop"] < F.get("pieces", index + 1)["start"],
            F.lit(True),
        )

    def merge_intervals(first: Column, last: Column) -> Column:
        return F.struct(
            first["start"].alias("start"),
            (last["stop"] - first["start"]).alias("windows"),
        )

    first_intervals = F.filter("pieces", lambda _, i: has_gap_after(i - 1))
    last_intervals = F.filter("pieces", lambda _, i: has_gap_after(i))
    return intervals_by_text.select(
        "key",
        F.zip_with(first_intervals, last_intervals, merge_intervals).alias("runs"),
    )


def _find_shared_anchor_positions(
    texts: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Return the positions of segments whose anchor occurs more than once, without shuffling any text."""

    def locate_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "data"):
            data, offsets = byte_view(block["data"])
            if len(data) < width:
                continue
            segments = Segments(
                *map(
                    np.concatenate,
                    zip(*find_segments(data, offsets, width, anchor_bytes)),
                )
            )
            view, stops = (
                memoryview(data),
                segments.start + segments.windows + width - 1,
            )
            digests = [
                xxhash.xxh3_128_digest(view[start:stop])
                for start, stop in zip(segments.start.tolist(), stops.tolist())
            ]
            yield pa.record_batch(
                {
                    "key": block["key"].take(segments.text),
                    "copies": block["copies"].take(segments.text),
                    "start": (segments.start - offsets[segments.text]).astype(np.int32),
                    "windows": segments.windows.astype(np.int32),
                    "anchor": segments.anchor.view(np.int64),
                    "echoes": segments.echoes,
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    schema = StructType([texts.schema["key"], *StructType.fromDDL(_SEGMENT_FIELDS)])
    all_segments = materialize(texts.mapInArrow(locate_segments, schema), "anchors")
    anchor_counts = all_segments.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("echoes").cast("long")).alias("seen")
    )
    candidates = lookup_join(
        all_segments, anchor_counts.filter("seen > 1"), "anchor", "anchor", ["seen"]
    ).filter(F.isnotnull("seen"))
    positions = materialize(candidates.drop("seen", "echoes"), "shared-anchors")
    release(all_segments)
    return positions


def _deduplicate_segments(
    positions: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return one row per distinct segment, with `key` (its digest), `anchor`, `windows`, `copies` and `data`."""
    distinct_segments = positions.groupBy("digest", "anchor", "windows").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("first")
    )
    segment = F.struct(
        F.col("digest").alias("key"), "anchor", "windows", "copies", "first.start"
    )
    segments_by_text = distinct_segments.groupBy("first.key").agg(
        F.collect_list(segment).alias("wanted")
    )

    def extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "data"):
            data, offsets = byte_view(block["data"])
            segments = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
            starts = (
                np.repeat(offsets[:-1], block["wanted"].value_lengths())
                + segments["start"].to_numpy()
            )
            stops = starts + segments["windows"].to_numpy() + width - 1
            buffer = data.tobytes()
            segment_bytes = [
                buffer[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            ]
            yield segments.drop_columns("start").append_column(
                "data", pa.array(segment_bytes, pa.binary())
            )

    sources = (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(segments_by_text, "key")
        .select("data", "wanted")
    )
    return sources.mapInArrow(
        extract_segments,
        "key binary, anchor long, windows int, copies long, data binary",
    )


def _sort_suffixes(segments: DataFrame, width: int) -> DataFrame:
    def find_repeats(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for block in blocks(batches, "data", _SORT_BYTES):
            # Buffer the last anchor's rows, since that group may continue in the next block.
            if last_group_start := run_offsets(block["anchor"].to_numpy())[-2]:
                yield _find_repeats_in_segments(
                    pa.concat_batches([*pending, block[:last_group_start]]), width
                )
                pending = []
            pending.append(block[last_group_start:])
        if pending:
            yield _find_repeats_in_segments(pa.concat_batches(pending), width)

    by_anchor = (
        segments.select("anchor", "key", "copies", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return by_anchor.mapInArrow(find_repeats, "key binary, start int, windows int")


def _find_repeats_in_segments(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return runs of windows whose total `copies` exceeds one. Equal windows are adjacent in suffix order."""
    data, offsets = byte_view(segments["data"])
    segment_idx = np.repeat(np.arange(len(segments), dtype=np.int32), np.diff(offsets))
    suffixes = suffix_array(data, width)
    windows = suffixes[suffixes + width <= offsets[1:][segment_idx[suffixes]]]
    group_starts = np.flatnonzero(
        np.append(True, common_prefix_lengths(data, windows, width) < width)
    )
    copies = np.add.reduceat(
        segments["copies"].to_numpy()[segment_idx[windows]], group_starts
    )

    is_repeated = np.zeros(len(data), bool)
    is_repeated[windows] = np.repeat(
        copies > 1, np.diff(group_starts, append=len(windows))
    )
    runs = run_offsets(np.where(is_repeated, segment_idx, -1))
    starts = runs[:-1][is_repeated[runs[:-1]]]
    lengths = np.diff(runs)[is_repeated[runs[:-1]]]
    return pa.record_batch(
        {
            "key": segments["key"].take(segment_idx[starts]),
            "start": (starts - offsets[segment_idx[starts]]).astype(np.int32),
            "windows": lengths.astype(np.int32),
        }
    )


def _merge_runs_into_spans(runs: list[dict], width: int) -> list[tuple[int, int]]:
    """Merge ascending runs of windows into the maximal byte spans they cover."""
    spans: list[tuple[int, int]] = []
    for run in runs:
        start = (
            spans.pop()[0] if spans and run["start"] <= spans[-1][1] else run["start"]
        )
        spans.append((start, run["start"] + run["windows"] + width - 1))
    return spans


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
