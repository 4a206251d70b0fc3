"""Build word shingle sets for document similarity, and prefilter documents that cannot have a near-duplicate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.batches import (
    Batches,
    blocks,
    enumerate_lists,
    extend,
    to_long_list_array,
    lengths_to_offsets,
    word_hashes,
)
from starloom.llm.documents import materialize
from starloom.scratch import release


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, with per-text offsets.

    A text with fewer than `width` words produces a single shingle of all its words. A text with no words produces none.
    """
    words, offsets = word_hashes(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, shingle_idx = enumerate_lists(shingle_counts)
    starts = offsets[text_idx] + shingle_idx
    text_lengths = word_counts[text_idx]
    shingles = words[starts]
    for step in range(1, width):
        shingles = np.where(
            step < text_lengths,
            extend(shingles, words.take(starts + step, mode="clip")),
            shingles,
        )

    bounds = lengths_to_offsets(shingle_counts)
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = (shingle_idx == 0) | (shingles != np.roll(shingles, 1))
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[bounds],
    )


def screen_candidates(texts: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Return `row_key`, a unique id `row`, the shingle set `size` and the candidate flag `may_link` for each row.

    A set that is `threshold_pct` percent similar to another shares at least that percentage of its shingles, so it can
    be ruled out if too many of them occur in no other document. For a typical document, counting the shingles in a
    small part of the hash range is enough to prove this. The sampled range only affects how many documents are pruned
    early, never which pairs match.
    """
    max_probe_hash = min(2 * (100 - threshold_pct), 100) * (2**64 - 1) // 100

    def sample_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            shingles, offsets = shingle_sets(block["text"], width)
            is_probe = shingles <= max_probe_hash
            probes = to_long_list_array(
                shingles[is_probe], lengths_to_offsets(is_probe)[offsets]
            )
            yield pa.record_batch(
                {
                    "row_key": block["row_key"],
                    "size": np.diff(offsets),
                    "probes": probes,
                }
            )

    schema = StructType(
        [texts.schema["row_key"], *StructType.fromDDL("size long, probes array<long>")]
    )
    doc_probes = materialize(
        texts.mapInArrow(sample_shingles, schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "probes",
    )
    by_shingle = doc_probes.select("row", F.explode("probes").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("row").alias("row"), F.count("*").alias("holders")
    ).filter("holders = 1")
    singleton_counts = singletons.groupBy("row").agg(F.count("*").alias("own"))
    size = F.col("size")
    is_candidate = (size > 0) & (
        100 * (size - F.zeroifnull("own")) >= threshold_pct * size
    )
    screened = doc_probes.join(singleton_counts, "row", "left").select(
        "row_key", "row", "size", is_candidate.alias("may_link")
    )
    screened = materialize(screened, "screened")
    release(doc_probes)
    return screened


def build_shingle_sets(texts: DataFrame, screened: DataFrame, width: int) -> DataFrame:
    """Return `row_key`, `row`, `shingles` and their 128-bit `digest` for each candidate document."""

    def compute_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            shingles, offsets = shingle_sets(block["text"], width)
            digests = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            with_shingles = block.drop_columns("text").append_column(
                "shingles", to_long_list_array(shingles, offsets)
            )
            yield with_shingles.append_column("digest", pa.array(digests, pa.binary()))

    candidate_keys = (
        screened.filter("may_link").groupBy("row_key").agg(F.min("row").alias("row"))
    )
    candidates = texts.join(candidate_keys, "row_key").select("row_key", "row", "text")
    schema = StructType(
        [
            *candidates.drop("text").schema,
            *StructType.fromDDL("shingles array<long>, digest binary"),
        ]
    )
    return candidates.mapInArrow(compute_shingles, schema)
