"""Two-stage suffix array construction within a task, based on Itoh and Tanaka (1999) and Ko and Aluru (2003).

Only S-type suffixes (those smaller than their successor, about half) are sorted by byte comparison. The order of the
remaining L-type suffixes is induced from them in a single scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.batches import lengths_to_offsets, run_offsets


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix offsets, sorted by their first `depth` bytes. `data` must be non-empty and is zero-padded."""
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_suffixes = _sort_directly(data, _is_s_type(data), depth)
    s_bucket_offsets = lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))

    suffixes = np.empty(len(data), np.int64)
    next_free = bucket_offsets[:-1].copy()
    prev_bytes = np.concatenate([[-1], data[:-1]]).astype(np.int16)
    # The last suffix sorts first in its bucket.
    suffixes[next_free[data[-1]]] = len(data) - 1
    next_free[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        # L-type suffixes come first in the bucket. Within a run of this byte, each is induced from its successor.
        cursor = bucket_offsets[byte]
        while cursor < next_free[byte]:
            frontier = suffixes[cursor : next_free[byte]]
            induced = frontier[prev_bytes[frontier] == byte] - 1
            cursor = next_free[byte]
            next_free[byte] += len(induced)
            suffixes[cursor : next_free[byte]] = induced
        suffixes[next_free[byte] : bucket_offsets[byte + 1]] = s_suffixes[
            s_bucket_offsets[byte] : s_bucket_offsets[byte + 1]
        ]

        bucket = suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        induced = bucket[prev_bytes[bucket] > byte] - 1
        induced = induced[np.argsort(data[induced], kind="stable")]
        induced_counts = np.bincount(data[induced], minlength=256)
        suffixes[
            np.repeat(
                next_free - lengths_to_offsets(induced_counts)[:-1], induced_counts
            )
            + np.arange(len(induced))
        ] = induced
        next_free += induced_counts
    return suffixes


def common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes in `starts`, capped at `depth`."""
    prefixes = _prefixes(data, starts, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return the offsets of S-type suffixes: those whose first byte is smaller than the next differing byte."""
    runs = run_offsets(data)
    values = data[runs[:-1]]
    return np.flatnonzero(
        np.repeat(np.append(values[:-1] < values[1:], False), np.diff(runs))
    )


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer key, then break ties using all `depth` bytes."""
    sort_keys = _prefixes(data, starts, 8).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(sort_keys)
    starts = starts[order]
    group_sizes = np.diff(run_offsets(sort_keys[order]))
    tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    full_prefixes = _prefixes(data, starts[tied], depth).view(f"S{depth}").ravel()
    starts[tied] = starts[tied[np.argsort(full_prefixes, kind="stable")]]
    return starts


def _prefixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth)), depth)[starts]
