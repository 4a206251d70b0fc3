"""Split texts into overlapping segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash among its substrings of a fixed, shorter
length. It depends only on the window's bytes, and adjacent windows usually share it. A segment is a run of consecutive
windows with the same anchor, so every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from starloom.llm.batches import GOLDEN_GAMMA, enumerate_lists, run_offsets

# Periodic text keeps the same anchor indefinitely, so runs longer than this are split.
MAX_WINDOWS = 512
# Windows hashed per chunk, chosen to fit in the CPU cache regardless of text length.
_CHUNK_SIZE = 1 << 16


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment.

    `start` is an offset into the concatenated texts. `echoes` flags segments whose anchor occurs again within the same
    run; only those can contain internal repeats.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    echoes: np.ndarray


def find_segments(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> Iterator[Segments]:
    """Yield segments covering every `width`-byte window that lies within one of the texts delimited by `offsets`."""
    text_bounds = np.union1d(offsets, offsets - width + 1)
    for chunk_start in range(0, len(data) - width + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + width - 1].astype(
            np.uint64
        )
        hashes = _sliding_reduce(chunk, anchor_bytes, _combine) * GOLDEN_GAMMA
        anchors = _sliding_reduce(hashes, width - anchor_bytes + 1, np.minimum)

        chunk_text_bounds = (
            text_bounds[
                slice(
                    *np.searchsorted(
                        text_bounds, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        )
        bounds = np.union1d(run_offsets(anchors), chunk_text_bounds)
        # If a run continues past a window that starts with its anchor, the anchor must occur again.
        anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
        has_repeated_anchor = np.searchsorted(
            anchor_starts, bounds[1:] - 1
        ) > np.searchsorted(anchor_starts, bounds[:-1])

        run_idx, split_idx = enumerate_lists(-(-np.diff(bounds) // MAX_WINDOWS))
        starts = bounds[run_idx] + split_idx * MAX_WINDOWS
        text_idx = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        window_counts = np.minimum(bounds[run_idx + 1] - starts, MAX_WINDOWS)
        in_bounds = chunk_start + starts + width <= offsets[text_idx + 1]
        yield Segments(
            *[
                values[in_bounds]
                for values in (
                    text_idx,
                    chunk_start + starts,
                    window_counts,
                    anchors[starts],
                    has_repeated_anchor[run_idx],
                )
            ]
        )


def _combine(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    combined = earlier * GOLDEN_GAMMA
    combined ^= combined >> 29
    combined += later
    return combined


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
