"""The log-frequency Bloom filter of Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

A key with count c is inserted once per level from 1 to 1 + log2(c). A lookup probes successive levels until one is
absent, so a count is never underestimated by more than the quantisation error. The filter is sharded into equal key
ranges, with each shard sized to its contents. An entry's bits share one 64-bit word, so a probe is one memory access.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.batches import extend

_BITS_SET_PER_ENTRY = 4
# Estimated count per level: the geometric mean of the smallest and largest counts that map to it.
COUNT_BY_LEVEL = np.sqrt(2.0 ** np.arange(-1, 64) * (2.0 ** np.arange(65) - 1))


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key. Shard ids are monotonically non-decreasing in the key."""
    return _scale_to_range(keys, np.uint64(num_shards))


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build one shard, as an array of 64-bit words, from distinct `keys` and their positive `counts`."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_bit_locations(keys, level, np.uint64(len(words))))
    return words


def read_levels(words: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key, or 0 if it is absent. `offsets` gives the shard boundaries in `words`."""
    shard_ids = get_shard_ids(keys, len(offsets) - 1)
    shard_starts = offsets[shard_ids]
    shard_sizes = np.diff(offsets).astype(np.uint64)[shard_ids]
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.flatnonzero(shard_sizes)
    for level in range(1, len(COUNT_BY_LEVEL)):
        word_idx, masks = _bit_locations(
            keys[active_idx], level, shard_sizes[active_idx]
        )
        active_idx = active_idx[
            words[shard_starts[active_idx] + word_idx] & masks == masks
        ]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels


def _bit_locations(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = extend(keys, np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for index in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << ((hashes >> 6 * index) & 63)
    return _scale_to_range(hashes, shard_sizes), masks


def _scale_to_range(hashes: np.ndarray, upper_bound: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * upper_bound >> 32).view(np.int64)
