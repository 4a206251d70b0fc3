"""Array helpers for processing Arrow record batches inside Spark tasks.

Variable-length lists are stored as one flat array plus `offsets`: list i spans `offsets[i]` to `offsets[i + 1]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_long_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert lists of hashes to an Arrow array matching Spark's `array<bigint>`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def blocks(
    batches: Batches, column: str, target_bytes: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `column` each. Larger values are never split."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = byte_view(batch[column])
            bounds = run_offsets(offsets[:-1] // target_bytes)
            yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))


def groups(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with the same numeric value in `column`."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch[column].to_numpy()))
    )
    for _, slices in groupby(runs, lambda run: run[column][0].as_py()):
        yield pa.concat_batches(list(slices))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def enumerate_lists(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list lengths."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - lengths_to_offsets(lengths)[list_indices],
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def extend(sequence_hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word."""
    return mix(sequence_hashes * GOLDEN_GAMMA + next_word_hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word, and the offsets of each text's words."""
    data, offsets = byte_view(texts)
    is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data | (data - ord("A") < 26).view(np.uint8) * 0x20
    uint64_windows = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    # Read each word in 8-byte chunks, hash each chunk with the number of remaining bytes, and sum the hashes.
    chunk_counts = (lengths + 7) >> 3
    word_idx, chunk_idx = enumerate_lists(chunk_counts)
    remaining = (lengths[word_idx] - 8 * chunk_idx).astype(np.uint64)
    chunks = uint64_windows[starts[word_idx] + 8 * chunk_idx] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        extend(remaining, mix(chunks)), lengths_to_offsets(chunk_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)
